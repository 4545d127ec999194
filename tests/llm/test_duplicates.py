"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from cohort_risk.llm import exact_dedup, simhash
from cohort_risk.llm.components import components
from cohort_risk.llm.samples import only_rows
from cohort_risk.sources.tables import read_table


def brute_exact(rows):
    groups = {}
    for doc_id, text in rows:
        plain = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups.setdefault(plain, []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        plain = re.sub("[\x20\x09-\x0d]", "", text or "")
        keep = min(groups[plain])[1]
        out.append((doc_id, keep, len(groups[plain]), doc_id == keep,
                    hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out)


def found_exact(docs, **options):
    found = exact_dedup.exact_duplicates(docs, **options)
    return sorted(map(tuple, found.drop("text_hash").collect()))


def test_exact_duplicates_match_brute_force(spark, sf001, odd_docs, no_docs):
    for docs in (read_table(spark, sf001, "documents"), odd_docs):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert found_exact(docs) == brute_exact(rows)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_shared_chunk_identifiers_do_not_join_different_texts(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found_exact(odd_docs, identify=lambda chunk: len(chunk) % 3) == brute_exact(rows)


def test_chunks_follow_content():
    rng = random.Random(5)
    text = bytes(rng.randrange(97, 123) for _ in range(2_500_000))
    ends = exact_dedup.cuts(text)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(text) and sizes.max() <= exact_dedup.MAX_CHUNK
    assert sizes[:-1].min() >= exact_dedup.MIN_CHUNK
    pieces = lambda t: {t[a:b] for a, b in zip([0, *exact_dedup.cuts(t)], exact_dedup.cuts(t))}
    kept = pieces(text) & pieces(b"inserted in front " + text)
    assert len(kept) > 0.9 * len(ends)


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    least = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3 and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def test_near_duplicates_match_brute_force(spark, sf001, odd_docs, no_docs):
    for docs in (read_table(spark, sf001, "documents"), odd_docs):
        prints = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.collect()]
        least = brute_components(prints)
        want = sorted((d, x, least[d]) for d, x in prints)
        found = simhash.near_duplicates(docs).collect()
        assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == want
        for keep in (exact_dedup.exact_duplicates, simhash.near_duplicates):
            left = only_rows(docs, keep(docs).filter("kept"))
            assert left.columns == docs.columns
            groups = keep(docs).select(keep(docs).columns[1 if keep is exact_dedup.exact_duplicates
                                                          else 2]).distinct().count()
            assert left.count() == groups
    assert simhash.near_duplicates(no_docs).count() == 0


def test_rows_without_id_stay_or_give_way(spark):
    """Made-up texts; the large identifier does not fit a double."""
    large = 2**60 + 1
    docs = spark.createDataFrame(
        [(None, "one two three"), (large, "one two three"), (None, "four five six seven")],
        "doc_id long, text string").coalesce(1)
    want = [(None, "four five six seven"), (large, "one two three")]
    same = lambda chunk: 1
    for found in (exact_dedup.exact_duplicates(docs), exact_dedup.exact_duplicates(docs, same),
                  simhash.near_duplicates(docs)):
        left = only_rows(docs, found.filter("kept")).collect()
        assert sorted(map(tuple, left), key=lambda r: r[1]) == want


def test_keys_meet_for_every_pair_within_three_bits():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 5000, dtype=np.int64) * 2 + rng.integers(0, 2, 5000)
    for bits in range(4):
        other = prints.view(np.uint64).copy()
        for i in range(len(other)):
            for bit in rng.choice(64, bits, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(bit)
        rows, keys = simhash.sought_keys(prints)
        sought = set(zip(rows.tolist(), keys.tolist()))
        stored = simhash.stored_keys(other.view(np.int64)).tolist()
        assert all(any((i, key) in sought for key in own) for i, own in enumerate(stored))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(60, 60), (5, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(7, 40)]}
    assert found == want
