"""Validation of JSON rating messages.

A body is a valid rating when it parses as one JSON object that holds
exactly one complete id key pair, ``from``/``to`` or ``fromUserId``/
``toUserId`` (keys are case-sensitive), plus ``rating``; both ids must be
JSON integers (no fraction, exponent or quotes) that fit BIGINT and the
rating a JSON integer that fits INT.  Key order, white space and extra keys
do not matter.

Parsing uses Spark's VARIANT type, so a body is read once, inside the JVM.
``schema_of_variant`` reports ``BIGINT`` only for plain integer literals
that fit 64 bits: ``7.0`` is a DECIMAL, ``1e2`` a DOUBLE, ``"7"`` a STRING.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two namings of the id keys that partner apps use.
SHORT_KEYS = ("from", "to")
LONG_KEYS = ("fromUserId", "toUserId")
RATING_KEY = "rating"


def parse_body(body: Column) -> Column:
    """Variant of the body, or null when it is not exactly one JSON value.

    The parser ignores text after a complete value.  Inside brackets such text
    is an error, and inside braces so is a stray closing bracket.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    single = nested.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single, F.variant_get(listed, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _has(v: Column, key: str) -> Column:
    return json_field(v, key).isNotNull()


def is_json_integer(x: Column) -> Column:
    """True for a JSON integer literal that fits BIGINT."""
    return F.coalesce(F.schema_of_variant(x) == "BIGINT", F.lit(False))


def parse_rating_message(body: Column) -> Column:
    """Struct ``(valid, from_user_id, to_user_id, rating)`` for one body."""
    v = parse_body(body)
    has_short = _has(v, SHORT_KEYS[0]) & _has(v, SHORT_KEYS[1])
    has_long = _has(v, LONG_KEYS[0]) & _has(v, LONG_KEYS[1])
    one_pair = has_short != has_long
    src = F.when(has_short, json_field(v, SHORT_KEYS[0])).otherwise(json_field(v, LONG_KEYS[0]))
    dst = F.when(has_short, json_field(v, SHORT_KEYS[1])).otherwise(json_field(v, LONG_KEYS[1]))
    score = json_field(v, RATING_KEY)
    score_int = F.try_variant_get(score, "$", "int")
    ok = (is_object(v) & one_pair
          & is_json_integer(src) & is_json_integer(dst)
          & is_json_integer(score) & score_int.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("valid"),
        F.when(ok, F.variant_get(src, "$", "bigint")).alias("from_user_id"),
        F.when(ok, F.variant_get(dst, "$", "bigint")).alias("to_user_id"),
        F.when(ok, score_int).alias("rating"),
    )


def value_kind(x: Column) -> Column:
    """Coarse JSON kind of a value: int, long_int, number, boolean, null or other.

    ``int`` is an integer literal that fits BIGINT, ``long_int`` one of up to 38
    digits that does not, and ``number`` any other number.
    """
    s = F.schema_of_variant(x)
    return (F.when(F.is_variant_null(x), F.lit("null"))
            .when(s == "BIGINT", F.lit("int"))
            .when(s.rlike(r"^DECIMAL\(\d+,0\)$") & F.try_variant_get(x, "$", "bigint").isNull(), F.lit("long_int"))
            .when(s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT"), F.lit("number"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("other")))
