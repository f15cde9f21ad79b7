"""Quality rules whose cutoffs are certified on labelled documents.

A document fails if it is very short or mostly repeats itself.  Further rules
compare a measure, such as symbols per word, with a cutoff.  Cutoffs are not
guessed: for each language and rule they move from lenient to strict as long
as an exact binomial test on labelled good documents shows that the rule
rejects at most ``MAX_FALSE_REJECTION`` of good documents.  The error level is
shared by all languages and rules (Bonferroni); along one rule, testing in a
fixed order until the first failure needs no further correction.

That takes about 300 labelled good documents in each of four languages, and
slightly more with more languages.  With fewer labels a rule rejects nothing.

Everything is computed by Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.session import broadcast_if_small, cut_lineage
from ratelab.sources.tables import read_table

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Largest share of good documents that one rule may reject, and the chance
# that any certified cutoff breaks it.
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

# A document is rejected above the cutoff.  Cutoffs run from lenient to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols_per_word": ("n_symbols / n_words", (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1)),
    "duplicate_lines_per_word": ("n_dup_lines / n_words", (0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02)),
    "repeated_word_share": ("n_repeat_words / n_words", (0.28, 0.25, 0.2, 0.15, 0.1, 0.05)),
    "mean_word_length": ("word_chars / n_words", (40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0)),
    "short_words": ("n_words / word_chars", (0.9, 0.7, 0.5, 0.4, 0.33, 0.3)),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """Words covered by windows whose word sequence occurs twice or more."""
    names = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                        lambda k: F.xxhash64(F.slice(words, k, window)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda name, k: F.struct(name.alias("name"), k.alias("at"))))

        def starts(rows: Column) -> Column:
            twin = lambda row, k: (F.get(rows, k - 1)["name"] == row["name"]) | (F.get(rows, k + 1)["name"] == row["name"])
            return F.array_sort(F.filter(F.transform(
                rows, lambda row, k: F.when(F.coalesce(twin(row, k), F.lit(False)), row["at"])), lambda at: at.isNotNull()))

        def total(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda a, k: F.least(F.coalesce(F.get(at, k + 1) - a, F.lit(window)), F.lit(window))),
                F.lit(0).cast("long"), lambda x, y: x + y)

        # Null neighbours mean "no twin on that side".
        return _let(_let(placed, starts), total)

    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(_let(names, count))


def _measures(text: Column) -> Column:
    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, WINDOW).alias("n_repeat_words"))
    return _let(F.array_remove(F.split(text, BLANKS), ""), of)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the five measures of each text (null: no words)."""
    text = F.coalesce("text", F.lit(""))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (docs.select(*keep, _measures(text).alias("measures"))
            .select(*keep, *(F.col("measures")[name].alias(name) for name in MEASURES))
            .withColumn("base_failed", failed))


def binomial_tail(hits: Column, trials: Column, chance: float) -> Column:
    """P(X <= hits) for X ~ Binomial(trials, chance), summed term by term.

    Above the mean the tail is over a third, so 1 is returned instead.
    """
    log_odds = F.lit(chance / (1 - chance))
    none = trials * F.log1p(F.lit(-chance))
    start = F.struct(none.alias("term"), F.exp(none).alias("total"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((trials - k + 1) / k * log_odds)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<long>"))
    return F.when(hits > trials * chance, F.lit(1.0)).otherwise(
        F.aggregate(steps, start, step, lambda state: state["total"]))


def certify(holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
            error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per ``lang`` with the strictest certified cutoff of each rule.

    ``holdout`` holds the measures of good documents that pass the base rules.
    A rule without a certified cutoff has a null one.
    """
    steps = [F.struct(F.lit(rule).alias("rule"), F.lit(k).alias("step"), F.lit(cutoff).alias("cutoff"),
                      F.count_if(F.expr(measure) > cutoff).alias("hits"))
             for rule, (measure, cutoffs) in RULES.items() for k, cutoff in enumerate(cutoffs)]
    counted = holdout.groupBy("lang").agg(F.count("*").alias("trials"), F.array(*steps).alias("steps"))
    languages = holdout.select("lang").distinct().agg(F.count("*").alias("languages"))
    tests = (counted.join(F.broadcast(languages))
             .select("lang", "trials", "languages", F.inline("steps"))
             .withColumn("passed", binomial_tail(F.col("hits"), F.col("trials"), max_false_rejection)
                         <= error_level / (len(RULES) * F.col("languages"))))
    # Rejections only grow along a rule, so the first failure ends it.
    last = tests.groupBy("lang", "rule").agg(
        F.coalesce(F.min(F.when(~F.col("passed"), F.col("step"))), F.lit(10_000)).alias("failed"),
        F.collect_list(F.struct("step", "cutoff")).alias("cutoffs"))
    cutoff = F.array_min(F.transform(F.filter("cutoffs", lambda c: c["step"] < F.col("failed")), lambda c: c["cutoff"]))
    return last.select("lang", "rule", cutoff.alias("cutoff")).groupBy("lang").agg(
        *(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES))


def judge(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``measured`` (with ``doc_id`` and ``lang``) plus ``kept``."""
    good = labels.filter("quality = 1").select("doc_id").distinct()
    cutoffs = certify(measured.filter("not base_failed").join(good, "doc_id", "left_semi"))
    cutoffs = broadcast_if_small(cut_lineage(cutoffs.withColumnRenamed("lang", "rule_lang")))
    breaks = [F.coalesce(F.expr(measure) > F.col(f"max_{rule}"), F.lit(False))
              for rule, (measure, _) in RULES.items()]
    broken = breaks[0]
    for other in breaks[1:]:
        broken = broken | other
    return (measured.join(cutoffs, measured["lang"].eqNullSafe(F.col("rule_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop("rule_lang", *(f"max_{rule}" for rule in RULES)))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of each document.

    Returns ``doc_id``, the five measures, ``base_failed`` and ``kept``, one row
    per input row.  A null or empty text has no words and fails.  A null
    language is a group of its own.  Without labels only the base rules reject.
    Other columns are ignored.
    """
    measured = cut_lineage(measure(docs, "doc_id", "lang"))
    return judge(measured, labels).select("doc_id", *MEASURES, "base_failed", "kept")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    return apply_quality_rules(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
