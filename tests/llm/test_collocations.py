"""Phrases whose words belong together, against a plain calculation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cohort_risk.llm import collocations
from cohort_risk.llm.spans import parts_of
from cohort_risk.session import run_path
from cohort_risk.sources.tables import read_table


def brute(rows, s):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(words[i:i + n] for n in range(1, 5)
                                         for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= s.least}
        dropped = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= s.share * phrases[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in dropped:
                score, _, l, r = min((s.scale * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:s.limit])]
    return sorted(out)


def check(docs, s):
    want = brute([(r.lang, r.text) for r in docs.select("lang", "text").collect()], s)
    assert sorted(map(tuple, collocations.collocations(docs, s).collect())) == want
    return want


def test_phrases_match_plain_calculation(spark, data_root, sf001, odd_docs, no_docs):
    assert len(check(read_table(spark, f"{data_root}/sf0.01", "documents"), collocations.Settings())) > 100
    check(read_table(spark, sf001, "documents"), collocations.Settings(least=3, share=50, limit=25))
    check(odd_docs, collocations.Settings(least=2, limit=7))
    assert collocations.collocations(no_docs).count() == 0


def test_search_stops_early_with_ties_and_repeats(spark):
    """Few different words, so that many phrases tie; made up for the test."""
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), " ".join(rng.choice(["x", "y", "zz", "É.", "the", "of"])
                                                    for _ in range(40))) for _ in range(120)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for limit in (1, 40):
        check(docs, collocations.Settings(least=4, limit=limit, share=60))


def test_words_that_share_a_number_get_others(spark):
    words = [f"{c}{i}" for i, c in enumerate("defghijklabc")]
    docs = spark.createDataFrame([("en", " ".join(words))] * 5, "lang string, text string")
    s = collocations.Settings(least=5, number_bits=6)
    found, seed = collocations.frequent_words(docs, s, run_path(spark, "test"))
    assert seed > 0 and sorted(r.word for r in found.collect() if r.word) == sorted(words)
    check(docs, s)


def test_long_texts_are_cut_between_pieces():
    breaks = collocations.CLASSES == collocations.BREAK
    text = b"one two three. four five, six seven eight nine ten eleven"
    parts = [t for part in parts_of([b"a b", text, b"", b"c"], breaks, 10) for t in part]
    assert parts == [text[:14], text[14:25], b"a b", text[25:], b"", b"c"]
