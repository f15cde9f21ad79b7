"""Erasing what tables still hold about users who are gone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.session import broadcast_if_small, cut_lineage


def _named_users(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return table.select(F.explode(F.array(*columns)).alias("user_id")).where("user_id is not null").distinct()


def _without_users(table: DataFrame, columns: tuple[str, ...], users: DataFrame) -> DataFrame:
    for column in columns:
        table = table.join(users, table[column] == users["_gone"], "left_anti")
    return table


def erase_missing_users(spark: SparkSession, tables: dict[str, tuple[DataFrame, tuple[str, ...]]],
                        profiles: DataFrame, folder: str) -> DataFrame:
    """Store each table without the rows that name a user without a profile.

    ``tables`` maps a name to a table and its user id columns.  The kept rows are
    written to ``<folder>/<name>`` as they are, repeated ones too; null ids name
    nobody.  The written tables are then searched for erased users, and the job
    fails if it finds any.  Returns ``table_name, n_kept, n_removed, n_users``, the
    last being the erased users that the table named.

    Only the ids that tables name are compared with the profiles.  The list of
    missing users is usually short, and then no table is shuffled to clean it.
    """
    named = reduce(DataFrame.unionByName, (_named_users(table, columns).withColumn("table_name", F.lit(name))
                                           for name, (table, columns) in tables.items()))
    missing = cut_lineage(named.join(profiles.select("user_id"), "user_id", "left_anti"))
    gone = broadcast_if_small(cut_lineage(missing.select(F.col("user_id").alias("_gone")).distinct()))
    found = {r.table_name: r["count"] for r in missing.groupBy("table_name").count().collect()}
    report = []
    for name, (table, columns) in tables.items():
        path = f"{folder}/{name}"
        _without_users(table, columns, gone).write.mode("errorifexists").parquet(path)
        kept = spark.read.schema(table.schema).parquet(path)
        left = _named_users(kept, columns).join(gone, F.col("user_id") == F.col("_gone"), "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{path} still names erased users")
        n_kept = kept.count()
        report.append((name, n_kept, table.count() - n_kept, found.get(name, 0)))
    return spark.createDataFrame(report, "table_name string, n_kept long, n_removed long, n_users long")
