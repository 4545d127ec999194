"""The corpus pipeline: every stage works on what the one before it left."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def after_each_stage(spark, docs, folder, path):
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = out[name] = spark.read.parquet(f"{path}/{name}")
    return out


@pytest.fixture
def clashing(spark, odd_docs, sf001):
    """Real documents among made-up odd ones, with columns named like those of the stages."""
    real = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "doc_id + 1000 AS doc_id", "text", "lang", "source", "n_chars AS key", "0.5 AS score")
    no_id = odd_docs.filter("doc_id = 9").selectExpr("cast(null AS long) AS doc_id", "text", "lang", "source",
                                                     "key", "score")
    return odd_docs.unionByName(real).unionByName(no_id).selectExpr("*", "1 AS kept", "2 AS copies")


def test_stages_keep_what_they_should(spark, clashing, sf001, tmp_path):
    stages = after_each_stage(spark, clashing, sf001, str(tmp_path))
    rows = {name: table.collect() for name, table in stages.items()}
    before = {r for r in clashing.collect()}
    for name in ("quality", "exact_dedup", "near_dedup", "mixing"):
        assert stages[name].columns == clashing.columns
        assert set(rows[name]) <= before
        before = set(rows[name])
    plain = lambda r: "".join((r.text or "").split())
    assert {plain(r) for r in rows["exact_dedup"]} == {plain(r) for r in rows["quality"]}
    assert max(Counter(map(plain, rows["exact_dedup"])).values()) == 1
    assert 0 < len(rows["near_dedup"]) <= len(rows["exact_dedup"]) < len(rows["quality"])
    ends = sum(r.start + r.length == r.doc_tokens for r in rows["packing"])
    assert ends == len(rows["mixing"])


def test_empty_table(spark, no_docs, sf001, tmp_path):
    stages = after_each_stage(spark, no_docs, sf001, str(tmp_path))
    assert [table.count() for table in stages.values()] == [0] * len(corpus_pipeline.STAGES)
