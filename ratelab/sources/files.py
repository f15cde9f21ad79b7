"""Readers for the text files the rating site exports.

All delimited files are headerless and positional: no quoting, no
trimming, further fields ignored.  A record is one line; LF, CRLF and a
bare CR all end a line, and gzip files are read transparently (one task
per gzip file, since gzip cannot be split).  Blank lines are skipped.  A
numeric field must be ASCII digits only; a missing, empty or non-numeric
field fails the job (``on_error="fail"``) or drops the record
(``on_error="drop"``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.functions.json_fields import is_json_integer, json_field, parse_body
from ratelab.functions.lines import DIGITS_ONLY

RATINGS_FIELDS = (("from_user_id", "bigint"), ("to_user_id", "bigint"), ("rating", "int"))
USERS_FIELDS = (("user_id", "bigint"), ("name", "string"))
GENDERS_FIELDS = (("user_id", "bigint"), ("gender", "string"))
CONNECTIONS_FIELDS = (("src", "bigint"), ("dst", "bigint"))
INTERESTS_FIELDS = (("user_id", "bigint"), ("nba_team", "string"), ("mlb_team", "string"),
                    ("nfl_team", "string"))
TEAMS_FIELDS = (("team_id", "bigint"), ("team_name", "string"))


def read_delimited(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]],
                   sep: str = ",", on_error: str = "fail") -> DataFrame:
    """Typed positional records of a delimited text file or folder."""
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    lines = lines.where(F.col("line") != "")
    parts = F.split(F.col("line"), re.escape(sep), -1)
    typed, checks = [], [F.size(parts) >= len(fields)]
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "string":
            value = raw
            checks.append(F.coalesce(raw != "", F.lit(False)))
        else:
            value = F.when(raw.rlike(DIGITS_ONLY), raw.try_cast(kind))
            checks.append(value.isNotNull())
        typed.append((name, value))
    ok = reduce(lambda a, b: a & b, checks)
    parsed = lines.select("line", ok.alias("_ok"), *[v.alias(n) for n, v in typed])
    if on_error == "drop":
        return parsed.where(F.col("_ok")).select(*[n for n, _ in fields])
    failing = F.raise_error(F.concat(F.lit("malformed record: "), F.col("line")))
    checked = F.when(F.col("_ok"), F.lit(True)).otherwise(failing.cast("boolean"))
    return parsed.where(checked).select(*[n for n, _ in fields])


def write_delimited(rows: DataFrame, path: str, sep: str = ",", line_end: str = "\n",
                    one_file_per: str | None = None) -> None:
    """Write rows as delimited text without header, quoting or trimming, to a new folder.

    A null is written as an empty field.  A field that holds ``line_end`` would
    break its line in two, so it gets the other of the two line ends, which marks
    the record as malformed for ``split_delimited``.  ``one_file_per`` names a
    column whose values get a file each instead of a field.
    """
    other = "\r" if line_end == "\n" else "\n"
    fields = [F.replace(F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(line_end), F.lit(other))
              for name in rows.columns if name != one_file_per]
    line = F.concat_ws(sep, *fields).alias("value")
    if one_file_per:
        writer = rows.select(one_file_per, line).repartition(one_file_per).write.partitionBy(one_file_per)
    else:
        writer = rows.select(line).write
    writer.mode("errorifexists").option("lineSep", line_end).text(path)


def split_delimited(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]],
                    sep: str = ",", line_end: str = "\n") -> DataFrame:
    """Every record of a text file or folder, typed, with its ``line`` and ``rejected``.

    A record is rejected, and its fields are null, if it has more or fewer fields
    than ``fields``, an empty one, one with a line end in it, or a number that is
    none.  A field that is not in the lines comes from the names of the folders.
    """
    lines = spark.read.option("lineSep", line_end).text(path)
    inside = [name for name, _ in fields if name not in lines.columns]
    parts = F.split(F.col("value"), re.escape(sep), -1)
    raw = {name: F.get(parts, inside.index(name)) if name in inside else F.col(name).cast("string") for name, _ in fields}
    typed = {name: raw[name] if kind == "string" else F.when(raw[name].rlike(r"\A-?[0-9]+\z"), raw[name].try_cast(kind))
             for name, kind in fields}
    whole = [typed[name].isNotNull() & ~raw[name].rlike(r"\A\z|[\r\n]") for name, _ in fields]
    ok = F.coalesce(reduce(lambda a, b: a & b, whole, F.size(parts) == len(inside)), F.lit(False))
    return lines.select(*(F.when(ok, value).alias(name) for name, value in typed.items()),
                        F.col("value").alias("line"), (~ok).alias("rejected"))


def scan_ratings(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``from_user_id, to_user_id, rating`` from comma-separated text or gzip."""
    return read_delimited(spark, path, RATINGS_FIELDS, on_error=on_error)


def scan_users(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    return read_delimited(spark, path, USERS_FIELDS, on_error=on_error)


def scan_genders(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    return read_delimited(spark, path, GENDERS_FIELDS, on_error=on_error)


def scan_connections(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Links stored in both directions, one ``src,dst`` line each."""
    return read_delimited(spark, path, CONNECTIONS_FIELDS, on_error=on_error)


def scan_interests(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """One favourite team per league per user."""
    return read_delimited(spark, path, INTERESTS_FIELDS, on_error=on_error)


def scan_teams(spark: SparkSession, paths_by_league: Mapping[str, str],
               on_error: str = "fail") -> DataFrame:
    """``league, team_id, team_name`` from one id/name list per league."""
    frames = [read_delimited(spark, path, TEAMS_FIELDS, on_error=on_error)
              .select(F.lit(league).alias("league"), "team_id", "team_name")
              for league, path in paths_by_league.items()]
    if not frames:
        raise ValueError("no team lists given")
    return reduce(DataFrame.unionByName, frames)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with the schema inferred from the whole input."""
    return spark.read.json(path)


def json_schema(spark: SparkSession, path: str) -> DataFrame:
    """The inferred schema of JSON Lines as ``(col_name, data_type)`` rows."""
    schema = spark.read.json(path).schema
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string")


def scan_ratings_json(spark: SparkSession, path: str,
                      fields: tuple[str, str, str] = ("from", "to", "rating")) -> DataFrame:
    """Ratings from JSON Lines whose keys are named by ``fields``.

    A record that is not JSON, or lacks a whole number in one of them, fails the job.
    """
    message = parse_body(F.col("value"))
    values = [F.when(is_json_integer(value), F.try_variant_get(value, "$", "int" if name == "rating" else "bigint")).alias(name)
              for name, value in zip(("from_user_id", "to_user_id", "rating"), (json_field(message, key) for key in fields))]
    lines = spark.read.text(path).select("value", *values)
    whole = reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in lines.columns[1:]))
    failing = F.raise_error(F.concat(F.lit("malformed record: "), F.col("value"))).cast("boolean")
    return lines.where(F.when(whole, F.lit(True)).otherwise(failing)).drop("value")


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL over DataFrames registered under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
