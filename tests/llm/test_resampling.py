"""Documents drawn to resemble a target, against a plain calculation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cohort_risk.llm import jobs, resampling
from cohort_risk.llm.spans import SpanCrc
from cohort_risk.sources.tables import read_table


def runs(text: str | None, most_words: int) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    found = [" ".join(words[i:i + n]) for n in range(1, most_words + 1)
             for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) for f in found]


def brute(docs, target, s):
    own = [(i, *runs(t, s.most_words)) for i, t in docs]
    corpus = Counter(h % s.buckets for _, _, found in own for h in found)
    wanted = Counter(h % s.buckets for t in target for h in runs(t, s.most_words)[1])
    below, above = corpus.total() + s.buckets, wanted.total() + s.buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * below / ((corpus[b] + 1) * above)))
            for b in corpus}
    out = []
    for doc_id, n_words, found in own:
        h = int(hashlib.sha256(f"{s.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x % s.buckets] for x in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, weight + noise, None, n_words])
    able = sorted((r for r in out if r[5] >= s.least_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:s.share * len(able) // 100]):
        row[4] = place + 1
    return sorted(tuple(r[:5]) for r in out)


def found(table):
    return sorted(map(tuple, table.select("doc_id", "n_features", "weight", "score", "rank").collect()))


def test_draw_matches_plain_calculation(spark, sf001, odd_docs):
    target = read_table(spark, sf001, "benchmark")
    wanted = [r.text for r in target.collect()]
    docs = read_table(spark, sf001, "documents")
    want = brute([(r.doc_id, r.text) for r in docs.collect()], wanted, resampling.Settings())
    assert found(jobs.resampled_documents(spark, sf001)) == want
    assert any(r[4] for r in want)
    s = resampling.Settings(most_words=3, buckets=100, least_words=3, share=50, seed=7)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found(resampling.resample(odd_docs, target, s)) == brute(rows, wanted, s)


def test_empty_tables_and_rows_without_id(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0
    docs = spark.createDataFrame([(None, "one two"), (2**60 + 1, "one two"), (None, None)],
                                 "doc_id long, text string")
    s = resampling.Settings(least_words=1, share=100)
    rows = resampling.resample(docs, no_docs, s).collect()
    assert {(r.doc_id, r.n_features, r["rank"] is None) for r in rows} == {
        (None, 2, False), (2**60 + 1, 2, False), (None, 0, True)}


@pytest.mark.parametrize("sizes", [[1, 2, 64, 63], [65, 128, 129, 3, 100_000], []])
def test_checksums_of_spans(sizes):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 200_000).astype(np.uint8)
    lengths = np.array(sizes, np.int64)
    starts = rng.integers(0, 100_000, len(sizes))
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert SpanCrc().of(data, starts, lengths).tolist() == want
