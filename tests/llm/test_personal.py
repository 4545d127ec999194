"""Personal data in texts: patterns against plain ones, other spellings on unseen texts."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest

from cohort_risk.llm import jobs, personal
from cohort_risk.sources.tables import read_table


def brute(text):
    """The patterns as they are defined, without care for long runs."""
    out = [(*m.span(), "email") for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m.group())][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    order = "email", "ip", "card", "phone"
    return sorted(out, key=lambda s: (s[0], order.index(s[2])))


# Invented addresses and numbers, odd ones among them.
ODD = ["a@b.c@d.e f@g h@i.j.k. @x.y é.z@q-r.st", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.0003.4 1.2.3",
       "4111 1111-1111 1111  4111111111111111 4111111111111112", "+1 (234) 555-0100) +12 +123456789.",
       "+1 234 555 0100 10.0.0.1 4111111111111111@x.yz", "", "@", "+", "a@b.cc%d@e.ff", "7", "１２３"]


def test_plain_spellings_match_the_patterns(spark, sf001):
    texts = ODD + [r.text for r in read_table(spark, sf001, "documents").collect()]
    for text in texts:
        assert [(a, b, personal.KINDS[k]) for a, b, k in personal.plain_spans(text)] == brute(text)


def test_long_runs_take_linear_time():
    began = time.process_time()
    for text in ("x" * 10**6 + "@", "9" * 10**6, "999." * 250_000, "+1" + " " * 10**6, "1 " * 500_000,
                 "a@" * 300_000, "1" + " " * 10**6, "9" * 10**6 + ".1"):
        assert personal.plain_spans(text) == []
        personal.windows(text, [])
    assert time.process_time() - began < 20


@pytest.fixture(scope="module")
def weights(spark, data_root):
    return personal.fit(read_table(spark, f"{data_root}/sf0.1", "documents").filter("doc_id % 2 = 0"))


def test_other_spellings_on_unseen_texts(spark, data_root, weights):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents").filter("doc_id % 2 = 1")
    rng, right, told, false = np.random.default_rng(8), 0, 0, 0
    for text in (r.text for r in docs.collect()):
        plain = personal.plain_spans(text)
        if len(plain) != 1:
            continue
        (start, end, kind), = plain
        new, personal_still = personal.respelt(text[start:end], kind, rng)
        changed = text[:start] + new + text[end:]
        found = [(a, b, k) for a, b, k, is_plain in personal.all_spans(changed, weights) if not is_plain]
        told += personal_still
        right += personal_still and (start, start + len(new), kind) in found
        false += len([s for s in found if not personal_still or s != (start, start + len(new), kind)])
    assert told > 80 and right / told > 0.9 and false / told < 0.05


def test_digests_and_odd_rows(spark, sf001, odd_docs, no_docs, weights):
    rows = {r.doc_id: r for r in jobs.personal_data(spark, sf001).collect()}
    for doc in read_table(spark, sf001, "documents").collect():
        want, row = brute(doc.text), rows[doc.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(k == kind for _, _, k in want) for kind in personal.KINDS]
        digest = ",".join(f"{k}:{a}:{b}" for a, b, k in want)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
        assert set(filter(None, digest.split(","))) <= set(row.spans.split(","))
    assert personal.find_personal(odd_docs, weights).count() == odd_docs.count()
    assert personal.find_personal(no_docs, weights).count() == 0
    ids = spark.createDataFrame([(None, "+1 234 555 0100"), (2**60 + 1, None)], "doc_id long, text string")
    assert [(r.doc_id, len(r.spans)) for r in personal.find_personal(ids, weights).collect()] == [
        (None, 1), (2**60 + 1, 0)]


def test_without_examples_only_patterns_count(spark, no_docs):
    weights = personal.fit(no_docs)
    assert personal.Lattice.of("no candidates, 12", []).best(weights) == []
    spans = personal.all_spans("ring (437) 555-0689 or +1 (437) 555-0689", weights)
    assert spans == [(23, 40, personal.PHONE, True)]
