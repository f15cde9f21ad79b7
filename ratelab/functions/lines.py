"""Validation of ``from_user_id,to_user_id,rating`` text lines.

A line is read positionally: no header detection, quoting or trimming.
After removing one trailing carriage return a line is

* ``empty``   when nothing is left,
* ``valid``   when it splits on commas into at least three fields and the
  first three are only ASCII digits that fit BIGINT, BIGINT and INT
  (further fields are ignored),
* ``invalid`` otherwise (headers, padded, empty or signed fields, other
  separators, fractions, words, too few fields).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII digits from start to absolute end (\z, so that a trailing line
# terminator is not silently accepted).
DIGITS_ONLY = r"\A[0-9]+\z"

# Case-insensitive form of the header line that some export files start with.
EXPORT_HEADER = "fromuserid,touserid,rating"


def strip_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_line(line: Column) -> Column:
    """Struct ``(status, from_user_id, to_user_id, rating)`` for one line.

    ``status`` is ``'valid'``, ``'invalid'`` or ``'empty'``; the typed
    fields are null unless the line is valid.
    """
    text = strip_one_cr(line)
    fields = F.split(text, ",", -1)
    f0, f1, f2 = (F.get(fields, i) for i in range(3))
    from_id = F.when(f0.rlike(DIGITS_ONLY), f0.try_cast("bigint"))
    to_id = F.when(f1.rlike(DIGITS_ONLY), f1.try_cast("bigint"))
    score = F.when(f2.rlike(DIGITS_ONLY), f2.try_cast("int"))
    ok = (F.size(fields) >= 3) & from_id.isNotNull() & to_id.isNotNull() & score.isNotNull()
    status = (F.when(text == "", F.lit("empty"))
              .when(ok, F.lit("valid"))
              .otherwise(F.lit("invalid")))
    return F.struct(
        status.alias("status"),
        F.when(ok, from_id).alias("from_user_id"),
        F.when(ok, to_id).alias("to_user_id"),
        F.when(ok, score).alias("rating"),
    )


def is_header(line: Column) -> Column:
    """True when the line is the export header, compared without case."""
    return F.lower(strip_one_cr(line)) == F.lit(EXPORT_HEADER)
