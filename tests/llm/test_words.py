"""Texts expand to the same numbers whatever a word table has forgotten."""

from __future__ import annotations

import numpy as np

from cohort_risk.llm.words import WordTable, end_to_end, slices
from tests.llm.conftest import words


def test_a_small_table_gives_the_same_numbers():
    def numbers(new):
        return end_to_end([list(w)[:3] for w in new])

    texts = [words(i % 7, 40).encode() for i in range(60)] + [b"", b" \n"]
    small, large = WordTable(numbers, most=50), WordTable(numbers)
    for part in slices(texts, 500):
        for one, other in zip(small.expand(texts[part]), large.expand(texts[part])):
            assert np.array_equal(one, other)
    assert len(small.codes) < len(large.codes)
