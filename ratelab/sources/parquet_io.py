"""Parquet storage of rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.functions.dates import utc_date


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet to a folder that must not exist yet."""
    if partition_by:
        # Adaptive execution sizes the write tasks per partition value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table, with the schema of ``like`` when given.

    Passing the schema keeps partition columns at their written type
    instead of re-inferring them from folder names.
    """
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def with_rated_date(df: DataFrame) -> DataFrame:
    return df.withColumn("rated_date", utc_date(F.col("rated_at")))


def replace_dates(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the stored rows of the dates present in ``rows``.

    Uses dynamic partition overwrite: only the ``rated_date=`` folders that
    receive rows are rewritten; every other date stays untouched.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("rated_date").parquet(path)
    finally:
        spark.conf.set(key, previous)
