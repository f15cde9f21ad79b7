"""Edge-list text files: one ``SRC DST`` line per directed edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_edge_list(edges: DataFrame, path: str) -> None:
    """Write ``src dst`` lines to a new folder; fails if the folder exists."""
    lines = edges.select(F.concat_ws(" ", F.col("src").cast("string"),
                                     F.col("dst").cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read every edge-list file of a folder (or glob), keeping direction.

    Lines are split on white space; empty lines and lines starting with
    ``#`` are skipped and fields beyond the second are ignored.  A line with
    a non-numeric id fails the job.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"))
    text = text.select(F.regexp_replace("line", r"\A\s+|\s+\z", "").alias("line"))
    kept = text.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    fields = F.split(F.col("line"), r"\s+")
    ids = [F.when(F.get(fields, i).rlike(r"\A-?[0-9]+\z"), F.get(fields, i).try_cast("long"))
           for i in (0, 1)]
    bad = F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("line")))
    checked = [F.coalesce(x, bad.cast("long")) for x in ids]
    return kept.select(checked[0].alias("src"), checked[1].alias("dst"))
