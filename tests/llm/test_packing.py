"""Packed sequences hold every token once and little padding."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cohort_risk.llm import packing
from cohort_risk.sources.tables import read_table

FILE = "word_bpe_49k.json"
#: Spells a number without digits, which a tokenizer would take one by one.
LETTERS = str.maketrans("0123456789", "ghijklmnop")


def check_packed(docs, path, window=2048):
    rows = packing.pack(docs, path, window=window).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1)
                  for r in docs.collect())
    documents, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
    assert sum(r.length for r in rows) == sum(len(w) - 1 for w in want)
    for (doc_id, tokens), pieces in documents.items():
        pieces.sort()
        if sum(len(ids) for _, ids in pieces) == tokens:  # a repeated doc_id has its pieces twice
            assert (doc_id, *(i for _, ids in pieces for i in ids)) in want
    return sum(r.length for r in rows) / (window * max(1, len(sequences)))


def test_tables_are_packed_tightly(spark, sf01, tokenizer_dir):
    docs = read_table(spark, sf01, "documents")
    path = os.path.join(tokenizer_dir, FILE)
    assert check_packed(docs, path) > 0.98
    assert check_packed(docs.repartition(6), path, window=256) > 0.9


def test_odd_rows(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, FILE)
    check_packed(odd_docs, path)
    assert packing.pack(no_docs, path).count() == 0


def test_open_windows_are_bounded_and_gaps_filled():
    rng = np.random.default_rng(2)
    packer, closed = packing.Packer(100, 4, 5), []
    for i in range(500):
        closed += packer.add_document(i, np.arange(rng.integers(1, 260)))
        assert len(packer.free) <= 4
    assert min(sum(len(p[2]) for p in w) for w in closed) >= 95


def test_documents_without_id_leave_other_ids_whole(spark, tokenizer_dir):
    docs = spark.createDataFrame([(None, "one"), (2**60 + 1, "two")],
                                 "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, f"{tokenizer_dir}/word_bpe_49k.json").collect()
    assert {r.doc_id for r in pieces} == {None, 2**60 + 1}


def test_ids_are_those_of_whole_texts(tokenizer_dir):
    """Odd signs, added tokens and unusual white space among ordinary words; made up for the test."""
    definition = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, table = Tokenizer.from_str(definition), packing.tokenizer_for(definition)
    texts = ["Don't, I'M 'S a\u0301 \u01c4x \u0391\u03a3 ok", "", "x<|endoftext|>y z", "one\u3000two three",
             "1\u00bd \uff11\uff12 \u00b2.", " ", "ordinary words, Ordinary words."]
    for part in (texts[:2], texts[2:4], texts[4:], texts):
        ids, counts = table.expand([t.encode() for t in part])
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_rare_words_take_little_memory(tokenizer_dir):
    """A worker keeps its table between tasks, so parts of words must not pile up in it."""
    definition = Path(tokenizer_dir, FILE).read_text(encoding="utf-8")
    pieces = packing.Pieces(Tokenizer.from_str(definition), packing.split_pattern(definition))
    tracemalloc.start()
    for start in range(0, 300_000, 10_000):
        pieces.encode([f"q{i:x}".translate(LETTERS) for i in range(start, start + 10_000)])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 30_000_000
