"""Access to the stored Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_log").select(
        "rating_id", "from_user_id", "to_user_id", "rating", "rated_at")
