"""Normalisation of free-text profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The gender codes a profile may carry: male, female, unknown.
GENDER_CODES = ("M", "F", "U")


def norm_team_name(name: Column) -> Column:
    """Lower case, apostrophes removed, white space trimmed and collapsed."""
    lowered = F.lower(name)
    no_apostrophe = F.regexp_replace(lowered, "'", "")
    collapsed = F.regexp_replace(no_apostrophe, r"\s+", " ")
    return F.regexp_replace(collapsed, r"\A | \z", "")


def clean_gender(code: Column) -> Column:
    """Upper-cased gender value with outer white space removed."""
    return F.upper(F.regexp_replace(code, r"\A\s+|\s+\z", ""))
