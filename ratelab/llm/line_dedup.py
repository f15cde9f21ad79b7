"""Removal of runs of lines that an earlier document already holds.

Every ``RUN`` consecutive lines, and every long line alone, are a run that is
named by the hash of its lines.  Each run stays at its first place and goes
elsewhere; longer repeated passages go as runs that overlap.

Everything is computed by Spark expressions.  Only hashes are joined until the
texts are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.sources.tables import read_table

# Lines in the shortest run that is removed.
RUN = 2
# A line of so many words is a run of its own.
LONG_LINE = 8
_BLANK = r"[ \t\r\x0b\x0c]"
_LONG = rf"^{_BLANK}*+(?:[^ \t\r\x0b\x0c]++{_BLANK}++){{{LONG_LINE - 1}}}[^ \t\r\x0b\x0c]"


def _line_names(text: Column) -> Column:
    """Number and hash of each line with a word, ignoring outer blanks, and whether it is long."""
    trimmed = lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    numbered = F.transform(F.split(text, "\n"), lambda line, k: F.struct(
        k.alias("line"), F.xxhash64(trimmed(line)).alias("name"), (trimmed(line) != "").alias("full"),
        line.rlike(_LONG).alias("long")))
    return F.filter(numbered, lambda x: x["full"])


def _runs(docs: DataFrame, run: int) -> DataFrame:
    """Each run of lines with its first position, name and line numbers."""
    lines = docs.select("doc_id", F.explode(F.array(_line_names(F.coalesce("text", F.lit(""))))).alias("lines"))
    places = F.sequence(F.lit(1), F.size("lines"))

    def runs_at(starts: Column, length: int) -> Column:
        return F.transform(starts, lambda k: F.struct(
            k.alias("at"),
            F.xxhash64(F.transform(F.slice("lines", k, length), lambda x: x["name"])).alias("run_name"),
            F.transform(F.slice("lines", k, length), lambda x: x["line"]).alias("covers")))

    several = runs_at(F.filter(places, lambda k: k <= F.size("lines") - (run - 1)), run)
    alone = runs_at(F.filter(places, lambda k: F.get("lines", k - 1)["long"]), 1)
    return lines.filter(F.size("lines") > 0).select("doc_id", F.inline(F.concat(several, alone)))


def repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers of the lines to remove."""
    runs = _runs(docs, run)
    first = (runs.groupBy("run_name")
             .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.struct("doc_id", "at")).alias("last"))
             .filter("first != last").select("run_name", "first"))
    later = runs.join(first, "run_name").filter(F.struct("doc_id", "at") > F.col("first"))
    return (later.select("doc_id", F.explode("covers").alias("line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def remove_repeated_lines(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of ``text``.

    A run is ``run`` or more consecutive lines, blank lines not counted, or a
    single line of ``LONG_LINE`` or more words.  It is repeated if its lines also stand in a document with a smaller ``doc_id`` or further up in the
    same one.  Runs are judged on the input texts.  Null and empty texts stay;
    a text may become empty.  Rows that share a ``doc_id`` are treated as one
    document and keep or lose the same lines.  Adds ``n_removed_lines``; other
    columns pass through.
    """
    gone = repeated_runs(docs, run).select(F.col("doc_id").alias("__id"), F.col("lines").alias("__gone"))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    kept = F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda k: F.get(x, k)), "\n"))[0]
    return (docs.join(gone, F.col("doc_id") == F.col("__id"), "left")
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_removed_lines", F.coalesce(F.size("__gone"), F.lit(0)).cast("long"))
            .drop("__id", "__gone"))


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document without line runs that an earlier one holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
