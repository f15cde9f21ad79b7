"""How text filters interact: what each removes in every possible order.

A document is judged once by each filter, which gives a mask of the filters it
fails.  Documents of one part with the same mask behave alike in every order,
so only these few cells are followed: a fold over the letters of each order
says at which step a cell leaves and where it would have failed again.  The
cells' steps are then summed position by position.

Everything is computed by Spark expressions.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.sources.tables import read_table

BLANKS = r"[ \t-\r]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"

# Short, repetitive, shouting, with symbols, a copy of an earlier text.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_failures(text: Column) -> Column:
    """Whether a text fails each filter that looks at it alone."""
    def of(words: Column) -> Column:
        return F.array(
            F.size(words) < MIN_WORDS,
            100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(text),
            text.rlike(SYMBOLS))
    return F.transform(F.array(F.array_remove(F.split(text, BLANKS), "")), of)[0]


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails``, one boolean per filter, of each document.

    A text is a copy if a document with a smaller id holds the same text, in
    whatever part.  Texts are compared by their SHA-256 digests.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                         F.sha2(text, 256).alias("digest"), _text_failures(text).alias("fails"))
    # Joined on the id as well, so that a text with very many copies stays spread out.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (judged.join(first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", F.concat("fails", F.array(copy)).alias("fails")))


def _steps(order: Column, fails: Column, counts: Column) -> Column:
    """What happens to a cell at each step of one order."""
    nothing = F.lit(0).cast("long")

    def step(state: Column, k: Column) -> Column:
        letter = F.substring(order, k, F.lit(1))
        failing = F.get(fails, F.instr(F.lit(FILTERS), letter) - 1)
        there = state["there"]
        alone = F.size(F.filter(fails, lambda x: x)) == 1
        lost = lambda number: F.when(there & failing, number).otherwise(nothing)
        return F.struct(
            (there & ~failing).alias("there"),
            F.array_append(state["steps"], F.struct(
                k.alias("step"), letter.alias("filter"),
                F.when(there & ~failing, counts["n"]).otherwise(nothing).alias("kept"),
                lost(counts["n"]).alias("removed"),
                F.when(~there & failing, counts["n"]).otherwise(nothing).alias("redundant"),
                F.when(failing & alone, counts["n"]).otherwise(nothing).alias("unique_fails"),
                lost(counts["good"]).alias("good_lost"),
                lost(counts["toxic"]).alias("toxic_lost"))).alias("steps"))

    row = "struct<step:int,filter:string," + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
    start = F.struct(F.lit(True).alias("there"), F.array().cast(f"array<{row}>").alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per language.

    One row per ``part`` (a language, null counts as empty), ``filter_order`` and
    ``step``.  ``kept`` documents are left after the step and ``removed`` ones go
    here; ``redundant`` ones fail this filter but went earlier, ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are the removed ones
    labelled so.  ``shapley`` sums what the filter removes over all orders.

    A null text is empty.  Repeated labels of a document count once, as good or
    toxic if any says so.  A document without an id is never a copy.  Rows that
    repeat a ``doc_id`` are all counted, and are no copies of each other.  An
    empty table gives no rows; other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cells = (judge(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
             .agg(F.struct(F.count("*").alias("n"), F.count_if("good").alias("good"),
                           F.count_if("toxic").alias("toxic")).alias("counts")))
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    followed = F.transform(orders, lambda order: F.struct(
        order.alias("filter_order"), _steps(order, F.col("fails"), F.col("counts")).alias("steps")))
    steps = (cells.select("part", F.inline(followed)).select("part", "filter_order", F.inline("steps"))
             .groupBy("part", "filter_order", "step", "filter").agg(*(F.sum(name).alias(name) for name in COUNTS)))
    overall = Window.partitionBy("part", "filter")
    return steps.select("part", "filter_order", "step", *COUNTS, F.sum("removed").over(overall).alias("shapley"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
