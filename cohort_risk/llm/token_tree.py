"""Token counts that follow edits.

A text is cut where white space follows anything else. No token of the tokenizer's
patterns reaches over such a place, so what lies between can be counted on its own. A
document keeps a segment tree: each leaf holds the length and tokens of a run of
the text, each inner node the sums below it. An edit is found by descending the
lengths; only the leaves that it touches are encoded again, with a neighbour where
the cut between them is no longer one, and the sums above them are brought up to date.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_risk.session import ensure_importable

#: A leaf ends at the first cut behind so many characters.
LEAF_CHARS = 512

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_CUT = re.compile(r"(?<=\S)\s")

EDITS = "array<struct<start: int, length: int, replacement: string>>"


class Counter:
    """Counts the tokens of a text with a byte-level tokenizer, given as ranked merges."""

    def __init__(self, ranks: str) -> None:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                          special_tokens={})

    def tokens(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


def runs(text: str) -> list[str]:
    """The text in runs that can be counted on their own."""
    out, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


@dataclass
class TokenTree:
    """Sums over a binary tree stored by levels: node i has the children 2i and 2i + 1."""

    chars: np.ndarray
    tokens: np.ndarray
    encoded: int = 0

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        own = runs(text)
        leaves = 1 << max(0, len(own) - 1).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        tree.chars[leaves:leaves + len(own)] = [len(r) for r in own]
        tree.tokens[leaves:leaves + len(own)] = [counter.tokens(r) for r in own]
        level = leaves
        while level > 1:
            for sums in (tree.chars, tree.tokens):
                sums[level // 2:level] = sums[level:2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2
        return tree

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at a place, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more, extra = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += extra
            node //= 2

    def edit(self, text: str, start: int, length: int, replacement: str,
             counter: Counter) -> str:
        """Replace a span; returns the new text and brings the tree up to date."""
        start = min(start, len(text))
        end = min(start + length, len(text))
        first, left = self.find(max(0, start - 1))
        last, right = self.find(end)
        right += int(self.chars[last])
        new = text[:start] + replacement + text[end:]
        shift = len(new) - len(text)
        while right < len(text) and not _is_cut(new, right + shift):
            last, at = self.find(right)
            right = at + int(self.chars[last])
        while left and not _is_cut(new, left):
            first, left = self.find(left - 1)
        region = new[left:right + shift]
        self._set(first, len(region), counter.tokens(region))
        self.encoded += len(region)
        for node in range(first + 1, last + 1):
            self._set(node, 0, 0)
        return new


def _is_cut(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at].isspace() and not text[at - 1].isspace()


def masking_edits(text: str, spans_of: Callable[[str], list[tuple]], mask: str) -> Column:
    """Edits that put ``mask`` in place of every span, from the last to the first.

    ``spans_of`` gives tuples that begin with a span's start and end. Of spans that
    overlap, the first stays.
    """
    def edits(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            own, last = [], 0
            for start, end, *_ in spans_of(text):
                if start >= last:
                    own.append({"start": start, "length": end - start, "replacement": mask})
                    last = end
            out.append(own[::-1])
        return pd.Series(out)

    return F.pandas_udf(edits, EDITS)(F.coalesce(F.col(text).cast("string"), F.lit("")))


def count_after_edits(docs: DataFrame, ranks_path: str, edits: str = "edits") -> DataFrame:
    """Tokens of every document before and after its edits.

    ``docs`` needs ``doc_id``, ``text`` and an array of ``EDITS``, which are applied in
    order, each to the text that the one before it left; places count characters, and
    what lies beyond the text is ignored. A null text is empty, null edits are none.
    Rows that repeat a ``doc_id`` are counted each, other columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_edited``, ``chars_edited``
    (length of the new text), ``chars_encoded`` (encoded again for the edits) and the
    tree's sums over the tokens, ``tree``, with the total at place 1.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    ranks = spark.sparkContext.broadcast(Path(ranks_path).read_text(encoding="ascii"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"]):
                tree = TokenTree.of(text, counter)
                before = int(tree.tokens[1])
                for edit in edits:
                    text = tree.edit(text, edit["start"], edit["length"],
                                     edit["replacement"] or "", counter)
                rows.append((doc_id, before, len(edits), int(tree.tokens[1]), len(text),
                             tree.encoded, tree.tokens))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_edits", "n_tokens_edited",
                                              "chars_edited", "chars_encoded", "tree"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return (docs.select(F.col("doc_id").cast("string"), text, F.coalesce(edits, F.array().cast(EDITS)).alias("edits"))
            .mapInPandas(count, "doc_id string, n_tokens long, n_edits int, n_tokens_edited long, "
                                "chars_edited long, chars_encoded long, tree array<long>")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
