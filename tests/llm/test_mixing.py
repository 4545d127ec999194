"""The mix of sources: targets by water-filling, and copies that meet them."""

from __future__ import annotations

import re

import pytest

from cohort_risk.llm import mixing
from cohort_risk.sources.tables import read_table


def brute_targets(sizes: dict) -> dict:
    """Shares by weight; what is above a source's limit is shared out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] if None in sizes else []
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return target | full
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def size(text) -> int:
    return len(re.findall("[^\x20\x09-\x0d]+", text or ""))


@pytest.mark.parametrize("block", [512, 4])
def test_every_source_meets_its_target(spark, sf01, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = read_table(spark, sf01, "documents")
    sizes, by_source = {}, {}
    for r in docs.collect():
        sizes[r.doc_id] = size(r.text)
        by_source[r.source] = by_source.get(r.source, 0) + sizes[r.doc_id]
    targets = brute_targets(by_source)
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    for source, total in by_source.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {total}
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.taken for r in own) == pytest.approx(targets[source], abs=1)
        assert sum(r.part > 0 for r in own) <= 1
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(map(tuple, mixing.mix(docs.repartition(7)).collect())) == sorted(map(tuple, rows))


def test_expected_copies_do_not_depend_on_size(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + 49 * (i % 2)), "ab"[i % 3 == 0])
                                  for i in range(90)], "doc_id long, text string, source string")
    taken = {0: 0.0, 1: 0.0}
    for seed in range(12):
        for r in mixing.mix(docs, seed=seed).filter("source = 'a'").collect():
            taken[r.doc_id % 2] += (r.copies + r.part) / (12 * 30)
    assert taken[0] == pytest.approx(taken[1], abs=0.2)


def test_document_without_id_is_mixed_in(spark):
    docs = spark.createDataFrame([(None, "w " * 10, "a"), (1, "w " * 10, "a"), (2, "w", "b")],
                                 "doc_id long, text string, source string")
    rows = mixing.mix(docs, share=1.0, weights=(1.0,), most=1.5).collect()
    own = [r for r in rows if r.source == "a"]
    assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    taken = mixing.mixed_documents(docs, mixing.mix(docs, share=2.0)).collect()
    assert sum(r.doc_id is None for r in taken) == 2


def test_odd_rows(spark, odd_docs, no_docs):
    rows = mixing.mix(odd_docs).collect()
    assert all(r.taken == 0 for r in rows if r["size"] == 0)
    assert len(rows) == len({(r.doc_id, r.source) for r in rows}) == 12
    taken = mixing.mixed_documents(odd_docs, mixing.mix(odd_docs))
    assert taken.columns == odd_docs.columns
    copies = {(r.doc_id, r.source): r.copies for r in rows}
    assert {copies[r.doc_id, r.source] for r in taken.collect()} <= {0, 1, 2}
    assert mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(no_docs, mixing.mix(no_docs)).count() == 0
