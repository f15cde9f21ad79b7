"""When raters are active: their busiest hour and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.functions.dates import MICROS_PER_DAY, utc_date
from ratelab.session import cut_lineage

MICROS_PER_MINUTE = 60_000_000


def busiest_spans(log: DataFrame, minutes: int = 60, tasks: int | None = None) -> DataFrame:
    """Per rater the span of ``minutes`` with the most events, the earliest if several.

    ``log`` has one row per event.  A span starts at an event and ends before the
    event ``minutes`` later.  Returns ``from_user_id, n_ratings, started_at,
    n_people``.

    In order of time, each event opens a span and the end of its span closes one.  When
    a span closes, the number still open and itself are the events in it, so long and
    short spans cost the same.  Each UTC day of a rater is counted apart, together with
    the first ``minutes`` of the next, so one rater with very many events fills many
    tasks.  The best span of a day and its people are found where the day's events are,
    which are therefore dealt out once.  ``tasks`` says among how many these days are
    dealt; more of them keep each one's memory small.
    """
    length = minutes * MICROS_PER_MINUTE
    if not 0 < length <= MICROS_PER_DAY:
        raise ValueError("minutes must be between 1 and a day")
    day = F.floor(F.col("at") / F.lit(MICROS_PER_DAY))
    early = F.pmod("at", F.lit(MICROS_PER_DAY)) < length
    days = F.array_compact(F.array(day, F.when(early, day - 1)))
    events = (log.where("from_user_id is not null").select("from_user_id", "to_user_id", F.unix_micros("rated_at").alias("at"))
              .select("*", F.explode(days).alias("day")))
    events = events.repartition(*([tasks] if tasks else []), "from_user_id", "day")
    # When the rater last rated the same person that day; no person is never a new one.
    by_person = Window.partitionBy("from_user_id", "day", "to_user_id").orderBy("at")
    met = F.when(F.col("to_user_id").isNull(), F.col("at")).otherwise(F.lag("at").over(by_person))
    # Events after midnight only add to the spans of this day; their own belong to the next.
    change = F.when(F.col("day") == day, F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    closes = F.col("change") < 0
    marks = events.withColumn("met", met).select("from_user_id", "day", "at", "met", F.explode(change).alias("change")).withColumn(
        "at", F.when(closes, F.col("at") + length).otherwise(F.col("at")))
    by_day = Window.partitionBy("from_user_id", "day")
    # An event at the very end of a span is outside it.
    in_order = by_day.orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    span = F.struct((F.col("open") + 1).alias("n_ratings"), (length - F.col("at")).alias("earliest"))
    spans = marks.withColumn("open", F.sum("change").over(in_order)).withColumn("best", F.max(F.when(closes, span)).over(by_day))
    start = -F.col("best.earliest")
    inside = spans.where(~closes & F.col("at").between(start, start + length - 1))
    new = F.col("met").isNull() | (F.col("met") < start)
    # The rows are still in order of rater and day, so these groups need no memory.
    daily = inside.groupBy("from_user_id", "day").agg(F.max("best").alias("best"), F.count_if(new).alias("n_people"))
    return (daily.groupBy("from_user_id").agg(F.max(F.struct("best", "n_people")).alias("top"))
            .select("from_user_id", "top.best.n_ratings", F.timestamp_micros(-F.col("top.best.earliest")).alias("started_at"), "top.n_people"))


def rater_retention(log: DataFrame) -> DataFrame:
    """Of the raters who started in a month, how many rated in each month since.

    Months are UTC calendar months.  Returns ``cohort_month, month_no, n_raters,
    n_active, retention`` for every month up to the last one in the log, months
    without active raters too.
    """
    rated_on = utc_date(F.col("rated_at"))
    months = log.groupBy("from_user_id").agg(F.collect_set(F.year(rated_on) * 12 + F.month(rated_on) - 1).alias("months"))
    # One row per pair of months from here on.
    active = cut_lineage(months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
                         .groupBy("cohort", "month").agg(F.count("*").alias("n")))
    last = active.agg(F.max("month")).first()[0] or 0
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct(F.col("month") - F.col("cohort"), "n"))).alias("active"))
    n_raters = F.col("active")[F.lit(0)]
    n_active = F.coalesce(F.col("active")[F.col("month_no")], F.lit(0))
    return cohorts.select("*", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("month_no")).select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "month_no", n_raters.alias("n_raters"), n_active.cast("long").alias("n_active"), (n_active / n_raters).alias("retention"))
