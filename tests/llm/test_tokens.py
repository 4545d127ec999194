"""Token counts that follow edits agree with counting the edited text afresh."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cohort_risk.llm import jobs, personal, token_tree
from cohort_risk.llm.token_tree import Counter, TokenTree
from cohort_risk.sources.tables import read_table


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return Counter(Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_text())


@pytest.mark.parametrize("signs", ["ab  \n", "xyz 1'.,\t é", " \n"])
def test_random_edits(counter, monkeypatch, signs):
    monkeypatch.setattr(token_tree, "LEAF_CHARS", 8)
    rng = random.Random(len(signs))
    for _ in range(60):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(0, 200)))
        tree = TokenTree.of(text, counter)
        assert tree.tokens[1] == counter.tokens(text)
        for _ in range(12):
            start, length = rng.randrange(0, len(text) + 2), rng.randrange(0, 12)
            put = "".join(rng.choice(signs) for _ in range(rng.randrange(0, 6)))
            want = text[:start] + put + text[start + length:]
            text = tree.edit(text, start, length, put, counter)
            assert text == want and tree.chars[1] == len(text)
            assert tree.tokens[1] == counter.tokens(text)


def test_only_touched_leaves_are_encoded_again(counter):
    text = "some plain words " * 20_000
    tree = TokenTree.of(text, counter)
    tree.edit(text, 170_000, 5, "other", counter)
    assert 0 < tree.encoded < 3 * token_tree.LEAF_CHARS


def test_documents_match_the_tokenizer(spark, sf001, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    rows = jobs.token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        d: len(tokenizer.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}
    assert sum(r.n_edits for r in rows) > 0


def test_odd_rows(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    for docs in (odd_docs, no_docs):
        edited = docs.selectExpr("*", f"cast(if(doc_id = 4, array(struct(0, 99, null)), null)"
                                      f" as {token_tree.EDITS}) AS edits")
        rows = token_tree.count_after_edits(edited, path).collect()
        assert len(rows) == docs.count()
        assert all(r.n_tokens == 0 for r in rows if r.doc_id in (1, 2))
        assert all(r.n_tokens_edited == 0 for r in rows if r.doc_id == 4)


def test_ids_that_no_double_holds_and_missing_ones(spark, tokenizer_dir):
    rows = spark.createDataFrame([(None, "mail a.b@c.de now"), (2**60 + 1, "x")], "doc_id long, text string")
    edited = rows.coalesce(1).withColumn("edits", token_tree.masking_edits("text", personal.plain_spans, "#"))
    found = token_tree.count_after_edits(edited, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    assert {(r.doc_id, r.chars_edited) for r in found.collect()} == {(None, len("mail # now")), (2**60 + 1, 1)}
