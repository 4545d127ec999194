"""The quality classifier on held-out documents, and its parts."""

from __future__ import annotations

import numpy as np
import pytest

from cohort_risk.llm import jobs, quality
from cohort_risk.sources.tables import read_table


def auc(scores, labels) -> float:
    scores, labels = np.asarray(scores, float), np.asarray(labels)
    higher = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((higher > 0).mean() + (higher == 0).mean() / 2)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.quality_scores(spark, folder).filter("held_out")
    rows = found.join(read_table(spark, folder, "labels"), "doc_id").collect()
    good = [r.quality for r in rows]
    assert auc([r.score for r in rows], good) > 0.98
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.99
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.1


def test_odd_rows_get_scores(spark, odd_docs, no_docs):
    examples = spark.createDataFrame(
        [(None, 1), ("good words here", 1), ("BAD!! BAD!!", 0), ("x", None)], "text string, label int")
    weights = quality.fit(examples)
    rows = quality.score(odd_docs, weights).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in odd_docs.collect())
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1
    assert quality.score(no_docs, weights).count() == 0


def test_without_examples_every_score_is_even(spark, odd_docs):
    weights = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in quality.score(odd_docs, weights).collect()} == {0.5}


def test_scores_are_the_dot_product_of_ngram_shares():
    s = quality.Settings(bits=10)
    texts = [b"one two two THREE", b"", b"x"]
    places, counts = quality.ngrams(texts, s.bits, quality.unit_table())
    assert counts.tolist() == [2 * 5 - 1, 0, 1]
    at, x = quality._example(places[:9], s)
    assert x[:-1].sum() == pytest.approx(s.scale) and at[-1] == 1 << s.bits
