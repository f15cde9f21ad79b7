"""Physical plans have the shape the jobs are designed for."""

import os

import pytest

from ratelab import session
from ratelab.plans import profiles, ratings


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 not present")
    return path


def test_top_k_is_bounded_and_pruned(spark, base):
    text = plan_text(ratings.most_active_users(spark, base))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<rating_id:bigint,from_user_id:bigint>" in text


def test_current_ratings_combine_on_the_map_side(spark, base):
    df = ratings.current_ratings(spark, base)
    physical = df._jdf.queryExecution().executedPlan()
    text = physical.toString()
    # A partial aggregate before the shuffle and a final one after it.
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Exchange hashpartitioning(from_user_id" in text


def test_partitioned_checkpoint_spares_a_shuffle(spark):
    from pyspark.sql import functions as F

    from ratelab.session import cut_lineage_by_key
    big = spark.range(0, 5000).select((F.col("id") % 97).alias("src"), (F.col("id") % 3).alias("salt"),
                                      F.col("id").alias("v"))
    kept = cut_lineage_by_key(big.groupBy("src", "salt").agg(F.sum("v").alias("v")), "src", "salt",
                              partitions=6)
    other = spark.range(0, 100).select(F.col("id").alias("src"), (F.col("id") % 3).alias("salt"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(other.join(kept, ["src", "salt"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("Exchange hashpartitioning") == 1


def test_busiest_spans_deal_the_events_once(spark, base):
    """One exchange finds the copies, one brings the days of a rater together, one the best spans."""
    text = plan_text(ratings.busiest_hour_per_rater(spark, base))
    assert text.count("Exchange hashpartitioning") == 3 and "Join" not in text


def test_publishing_shuffles_scores_without_times(spark, base, workdir, monkeypatch):
    kept = []
    monkeypatch.setattr(profiles, "cut_lineage", lambda df: kept.append(df) or session.cut_lineage(df))
    profiles.publish_ratings_dataset(spark, base, f"{workdir}/published")
    assert kept[0].columns == ["from_user_id", "to_user_id", "rating"]
    assert "partial_max_by(struct(rating, rating#" in plan_text(kept[0])
