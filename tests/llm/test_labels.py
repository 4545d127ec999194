"""Toxicity and language on held-out documents, and the exactness of their parts."""

from __future__ import annotations

import numpy as np
import pytest

from cohort_risk.llm import jobs, language, toxicity
from cohort_risk.sources.tables import read_table


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (jobs.toxicity_scores(spark, folder).filter("held_out")
            .join(read_table(spark, folder, "labels"), "doc_id").collect())
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.75
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.02
    assert all(r.evidence for r in rows if r.predicted)


@pytest.mark.parametrize("many", [0, 150])
def test_search_is_exact(monkeypatch, many):
    """Against vectors worked out from the definition, for examples in several blocks."""
    monkeypatch.setattr(toxicity, "MANY", many)
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 600)
    own = [np.unique(np.append(rng.integers(0, 30 if y or rng.random() < 0.05 else 15, size),
                               rng.integers(30, 400, size)), return_counts=True)
           for y, size in zip(labels, rng.integers(1, 9, 600))]
    index = toxicity.build_index(list(range(600)), labels, *zip(*own))

    times = np.zeros((600, 400))
    for i, (terms, counts) in enumerate(own):
        times[i, terms] = counts
    having, toxic = (times > 0).sum(axis=0), (times[labels == 1] > 0).sum(axis=0)
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1) * (601 - labels.sum()) / (having - toxic + 0.5))
    weights = (np.log(601 / (having + 1)) + 1) * np.abs(ratio)
    known = having > 0

    def unit(times):
        vector = np.where(times > 0, 1 + np.log(np.maximum(times, 1)), 0) * weights * known
        return vector / np.linalg.norm(vector)

    dense = np.array([unit(t) for t in times])
    for n in range(100):
        terms = rng.choice(index.terms, 4) if n % 2 else np.repeat(*own[n])
        skip = None if n % 2 else n
        scores = dense @ unit(np.bincount(terms, minlength=400))
        if skip is not None:
            scores[skip] = 0
        want = np.sort(scores[scores > 1e-12])[::-1][:toxicity.NEIGHBOURS]
        found, near = index.nearest(*index.vector(np.searchsorted(index.terms, terms)), skip=skip)
        assert np.allclose(near, want) and np.allclose(scores[found], near)


def test_rare_words_of_toxic_examples_count(spark):
    """Made-up texts: an insult that few examples hold beside a frequent one."""
    insult = lambda i: " grumpfel" if i < 6 else " blorkig" if i < 30 else ""
    rows = [(i, f"we met on day {'abcdefghij'[i % 10]} in town" + insult(i), int(i < 30))
            for i in range(300)]
    index = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    new = spark.createDataFrame([(1, "you grumpfel"), (2, "we met in town")],
                                "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(new, index).collect()}
    assert {e.doc_id for e in found[1].evidence} <= set(range(6)) and found[1].evidence
    assert found[2].evidence and found[1].score > 0.5 > found[2].score


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = (jobs.languages(spark, folder).filter("held_out").join(
        read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").collect())
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_mixed_texts_get_their_shares(spark, sf01):
    docs = read_table(spark, sf01, "documents").filter("length(text) > 2000")
    model = language.fit(docs.selectExpr("text", "lang AS label"))
    half = {r.lang: r.text[:1000] for r in docs.filter("lang IN ('de', 'es')").collect()}
    row = language.identify(spark.createDataFrame(
        [(1, half["de"] + " " + half["es"])], "doc_id long, text string"), model).first()
    assert set(row.languages) == {"de", "es"}
    assert row.languages["de"] == pytest.approx(0.5, abs=0.15)


def test_a_text_may_have_more_than_four_languages():
    """Six made-up languages, each word certain to be of one of them."""
    likelihoods = np.full((600, 6), 1e-6)
    likelihoods[np.arange(600), np.arange(600) % 6] = 1
    found = language.chosen_shares(likelihoods, np.array([600]))
    assert found[0] == pytest.approx(np.full(6, 1 / 6), abs=1e-3)


def test_odd_rows(spark, odd_docs, no_docs):
    model = language.fit(odd_docs.selectExpr("text", "lang AS label"))
    rows = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert {d for d, r in rows.items() if r.lang_pred == "und"} == {1, 2, 3}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.identify(no_docs, model).count() == 0
    nothing = language.fit(no_docs.selectExpr("text", "lang AS label"))
    assert {r.lang_pred for r in language.identify(odd_docs, nothing).collect()} == {"und"}

    index = toxicity.fit(odd_docs.selectExpr("doc_id", "text", "doc_id % 2 AS label"))
    scores = toxicity.score(odd_docs, index).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    nothing = toxicity.fit(no_docs.selectExpr("doc_id", "text", "1 AS label"))
    assert toxicity.score(odd_docs, nothing).count() == odd_docs.count()
    assert toxicity.score(no_docs, nothing).count() == 0


def test_large_and_missing_ids_and_texts_without_letters(spark, odd_docs):
    """The large identifier does not fit a double."""
    rows = spark.createDataFrame([(None, "one two"), (2**60 + 1, "one two"), (3, "\u00b2 \u00bd 12_")],
                                 "doc_id long, text string").coalesce(1)
    ids = {None, 2**60 + 1, 3}
    model = language.fit(odd_docs.selectExpr("text", "lang AS label"))
    found = {r.doc_id: r.lang_pred for r in language.identify(rows, model).collect()}
    assert set(found) == ids and found[3] == "und" and found[None] != "und"
    index = toxicity.fit(rows.selectExpr("doc_id", "text", "1 AS label"))
    assert {r.doc_id for r in toxicity.score(rows, index).collect()} == ids
