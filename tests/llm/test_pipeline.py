"""The stages in order on a small stored table."""

import os

import pytest

import corpus_pipeline
from tests.llm.documents import SCHEMA, sample

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_keep_columns_and_shrink(spark, workdir):
    rows = sample(21)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{workdir}/labels.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    left = docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        out = spark.read.parquet(f"{workdir}/{number}")
        assert 0 < out.count() <= left, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        left, docs = out.count(), out
    assert docs.where("round_trip").count() == left < len(rows)


def test_near_copies_of_four_fifths_go(spark, workdir):
    """Four changed words in 200: 80 % of the runs of five words are shared, but less than 85 % of those of four."""
    words = [f"w{k}" for k in range(200)]
    near = [f"new{k}" if k in (30, 70, 110, 150) else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words), "en", "s", 1), (2, " ".join(near), "en", "s", 1), (3, "something else", "en", "s", 1)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), workdir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
