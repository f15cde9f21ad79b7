"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, as a stored
table, and writes its own; ``run`` applies them all.  A document's columns
stay the same until the last stage turns texts into token ids.

Null and empty texts fail the quality rules, and an empty table stays empty.
Of rows that repeat a ``doc_id`` one is kept.  Documents may have further
columns of any name; null languages and sources are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm.line_dedup import remove_repeated_lines
from ratelab.llm.mixing import mix_documents
from ratelab.llm.pieces import default_model_file, encode_documents
from ratelab.llm.quality_rules import apply_quality_rules
from ratelab.llm.similar_documents import similar_groups
from ratelab.session import scratch_dir
from ratelab.sources.tables import read_table


# Documents are near copies if they share this much of their runs of so many words.
NEAR_PERCENT = 80
NEAR_WORDS = 5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``.  Texts are shuffled only if an id repeats."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(docs, repeated).unionByName(once)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and rows that repeat a ``doc_id``."""
    docs = _without_repeats(docs)
    verdicts = apply_quality_rules(docs, read_table(spark, base_dir, "labels"))
    return _without(docs, verdicts.filter("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out runs of lines that an earlier document holds."""
    own = "n_removed_lines"  # a column that documents may have, too
    names = docs.columns
    changed = remove_repeated_lines(docs.withColumnRenamed(own, "_own_count"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("n_removed_lines") == 0, F.col("n_chars"))
                                     .otherwise(F.char_length("text").cast("long")))
    return changed.drop(own).withColumnRenamed("_own_count", own).select(*names)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _without(docs, similar_groups(docs, NEAR_PERCENT, NEAR_WORDS).filter("component_id != doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return _without(docs, mix_documents(docs).filter("not kept"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return encode_documents(docs, default_model_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the token ids."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
