"""The raw rating feeds: CSV export lines and JSON partner messages.

Each parser returns every input row with its verdict, so one pass over the
input feeds both the typed ratings and the quarantine of rejected rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelab.functions.json_fields import is_object, parse_body, parse_rating_message, value_kind
from ratelab.functions.lines import is_header, parse_line
from ratelab.session import cut_lineage


def classify_lines(lines: DataFrame) -> DataFrame:
    """``rating_lines`` rows plus ``status`` and the typed rating fields."""
    parsed = lines.select("file_name", "line_no", "line", parse_line(F.col("line")).alias("p"))
    return parsed.select("file_name", "line_no", "line", "p.*")


def scan_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings from valid lines, keeping file and line of each."""
    return (classify_lines(lines).where(F.col("status") == "valid")
            .select("file_name", "line_no", "from_user_id", "to_user_id", "rating"))


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as ratings (empty lines are skipped)."""
    return (classify_lines(lines).where(F.col("status") == "invalid")
            .select("file_name", "line_no", "line"))


def lines_file_summary(classified: DataFrame) -> DataFrame:
    """Per export file: lines, valid, invalid and empty lines, header flag."""
    status = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((status == "valid").cast("long")).alias("n_valid"),
        F.sum((status == "invalid").cast("long")).alias("n_invalid"),
        F.sum((status == "empty").cast("long")).alias("n_empty"),
        F.coalesce(F.max((F.col("line_no") == 1) & is_header(F.col("line"))),
                   F.lit(False)).alias("has_header"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """``rating_json`` rows plus ``valid`` and the typed rating fields."""
    parsed = messages.select("msg_id", "received_at", "body",
                             parse_rating_message(F.col("body")).alias("p"))
    return parsed.select("msg_id", "received_at", "body", "p.*")


def scan_rating_json(messages: DataFrame) -> DataFrame:
    """Typed ratings from valid messages, resent bodies included."""
    return (classify_messages(messages).where(F.col("valid"))
            .select("msg_id", "received_at", "from_user_id", "to_user_id", "rating"))


def quarantine_rating_json(messages: DataFrame) -> DataFrame:
    """Messages that are not valid ratings, null bodies included, unchanged."""
    return (classify_messages(messages).where(~F.col("valid"))
            .select("msg_id", "received_at", "body"))


def json_schema_report(bodies: DataFrame, column: str = "body") -> DataFrame:
    """Schema inferred from every body that is a JSON object.

    One row per top-level key: ``data_type`` is ``bigint`` when all non-null
    values are integers that fit 64 bits, ``double`` when all are numbers and
    some have a fraction, ``boolean`` when all are booleans and ``string``
    otherwise (strings, mixtures, nested values, longer integers, only nulls).  ``n_present`` counts the objects
    holding the key.  The keys of each object are exploded on the executors
    and summarised by one aggregation.
    """
    v = parse_body(F.col(column))
    objects = bodies.select(F.try_variant_get(v, "$", "map<string,variant>").alias("m"))
    kv = objects.where(F.col("m").isNotNull()).select(F.explode("m").alias("col_name", "value"))
    kinds = kv.select("col_name", value_kind(F.col("value")).alias("kind"))
    nonnull = F.col("kind") != "null"
    summary = kinds.groupBy("col_name").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.sum(nonnull.cast("long")).alias("n_values"),
        F.sum((F.col("kind") == "int").cast("long")).alias("n_int"),
        F.sum(F.col("kind").isin("int", "long_int").cast("long")).alias("n_any_int"),
        F.sum(F.col("kind").isin("int", "long_int", "number").cast("long")).alias("n_number"),
        F.sum((F.col("kind") == "boolean").cast("long")).alias("n_bool"))
    values = F.col("n_values")
    dtype = (F.when(values == 0, F.lit("string"))
             .when(F.col("n_int") == values, F.lit("bigint"))
             .when((F.col("n_number") == values) & (F.col("n_any_int") < values), F.lit("double"))
             .when(F.col("n_bool") == values, F.lit("boolean"))
             .otherwise(F.lit("string")))
    return summary.select("col_name", dtype.alias("data_type"), "n_present")


_UNQUOTED_OBJECT = re.compile(r"`(?:[^`]|``)*`|OBJECT<")


def _column_type(kind: T.DataType) -> T.DataType | None:
    """The type a column gets for an inferred one; None where values of several types mix."""
    if isinstance(kind, T.VariantType):
        return None
    if isinstance(kind, T.DecimalType):
        return T.DoubleType() if kind.scale else kind
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_column_type(kind.elementType) or T.StringType())
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, _column_type(f.dataType) or T.StringType()) for f in kind.fields])
    return T.StringType() if isinstance(kind, (T.NullType, T.StructType)) else kind


def infer_message_types(objects: DataFrame, column: str) -> dict[str, T.DataType]:
    """The type of every top-level key in a column of JSON objects (variants).

    The types of all objects are merged: integers and fractions give ``double``,
    lists and nested objects keep their inner types, and only nulls give
    ``string``.  Where texts and numbers mix, the key is ``bigint`` or ``double``
    if every text holds such a number, else ``string``.
    """
    merged = objects.agg(F.schema_of_variant_agg(F.col(column))).first()[0]
    if not merged.startswith("OBJECT<"):  # there are no objects
        return {}
    ddl = _UNQUOTED_OBJECT.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged)
    types = {f.name: _column_type(f.dataType) for f in T.DataType.fromDDL(ddl).fields}
    mixed = [name for name, kind in types.items() if kind is None]
    if mixed:
        values = F.try_variant_get(F.col(column), "$", "map<string,variant>")
        texts = objects.select(*(F.try_variant_get(F.get(F.transform(F.array(values), lambda m: m[name]), 0), "$", "string")
                                 .alias(f"v{k}") for k, name in enumerate(mixed)))
        fits = texts.agg(*(F.coalesce(F.every(F.col(f"v{k}").isNull() | F.col(f"v{k}").try_cast(kind).isNotNull()
                                              & F.col(f"v{k}").rlike(pattern)), F.lit(False))
                           for k in range(len(mixed))
                           for kind, pattern in (("bigint", r"\A-?[0-9]+\z"), ("double", r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z")))).first()
        for k, name in enumerate(mixed):
            types[name] = T.LongType() if fits[2 * k] else T.DoubleType() if fits[2 * k + 1] else T.StringType()
    return types


def typed_messages(messages: DataFrame, column: str = "body") -> DataFrame:
    """The JSON objects in ``column`` as a table, with one typed column per key.

    Names and types come from the messages (``infer_message_types``).  Other
    columns of ``messages`` stay in front.  Bodies that are not one JSON object
    are left out.  A key whose name is taken, apart from case, gets a number.
    """
    kept = [name for name in messages.columns if name != column]
    parsed = messages.select(*kept, parse_body(F.col(column)).alias("_message"))
    parsed = cut_lineage(parsed.where(is_object(F.col("_message"))))
    types = infer_message_types(parsed, "_message")
    taken, columns = {name.lower() for name in kept}, []
    for key, kind in types.items():
        name, number = key, 2
        while name.lower() in taken:
            name, number = f"{key}_{number}", number + 1
        taken.add(name.lower())
        value = F.try_variant_get(F.col("_values")[key], "$", kind.simpleString())
        columns.append((value if not isinstance(kind, (T.LongType, T.DoubleType)) else F.coalesce(
            value, F.try_variant_get(F.col("_values")[key], "$", "string").try_cast(kind))).alias(name))
    values = F.try_variant_get(F.col("_message"), "$", "map<string,variant>")
    return parsed.withColumn("_values", values).select(*kept, *columns)


# Key names of the JSON rating records, in output order.
JSON_RECORD_FIELDS = ("fromUserId", "toUserId", "rating")


def rating_json_value(fields=JSON_RECORD_FIELDS):
    """Compact JSON text ``{"fromUserId":F,"toUserId":T,"rating":R}`` of a row.

    Key names are a parameter; a null rating is written as ``null``.
    """
    record = F.struct(F.col("from_user_id").alias(fields[0]),
                      F.col("to_user_id").alias(fields[1]),
                      F.col("rating").alias(fields[2]))
    return F.to_json(record, {"ignoreNullFields": "false"})


def ratings_to_json(ratings: DataFrame, fields=JSON_RECORD_FIELDS) -> DataFrame:
    """One ``value`` column of compact JSON records."""
    return ratings.select(rating_json_value(fields).alias("value"))
