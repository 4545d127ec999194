"""Words of many texts at once, for the operators that work inside Arrow batches.

Texts come as UTF-8 bytes: splitting bytes on white space is exactly a split on
the six ASCII white-space characters, whatever else a text holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1_000_000


def utf8(column: str | Column) -> Column:
    """A text column as bytes, null as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


class Codes(dict):
    """Numbers words from 0 in order of appearance; ``new`` lists those not yet looked at."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, word) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new


def slices(texts: Sequence[bytes], most: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of consecutive texts of about ``most`` bytes; a longer text is a run of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def flatten(texts: Iterable[bytes],
            split: Callable[[bytes], list] = bytes.split) -> tuple[list, np.ndarray]:
    """All words of the texts in one list, and the number of words of each text."""
    words: list = []
    counts = []
    for text in texts:
        own = split(text)
        counts.append(len(own))
        words += own
    return words, np.array(counts, dtype=np.int64)


def looked_up(codes: dict, words: list, dtype=np.int64) -> np.ndarray:
    """The value of each word in a mapping that fills itself."""
    return np.fromiter(map(codes.__getitem__, words), dtype, len(words))


def end_to_end(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, and how many each has."""
    return (np.array([i for own in lists for i in own], np.int64),
            np.array([len(own) for own in lists], np.int64))


class WordTable:
    """Replaces each word of a text by numbers that depend on the word alone.

    ``numbers_of`` gets the words not met before and returns the numbers of all in one
    array, and how many each has. When the table holds more than ``most`` words, it
    forgets those met least.
    """

    def __init__(self, numbers_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 dtype=np.int64, most: int = 300_000) -> None:
        self.numbers_of, self.dtype, self.most = numbers_of, dtype, most
        self.codes = Codes()
        self.numbers = np.zeros(0, dtype)
        self.lengths = np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int64)

    def _gathered(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of these words in one array, and how many each has."""
        n = self.lengths[codes]
        first = np.cumsum(self.lengths) - self.lengths
        return self.numbers[np.repeat(first[codes] - starts_of(n), n) + np.arange(n.sum())], n

    def _forget(self) -> None:
        least = max(2, int(np.partition(self.met, -self.most // 2)[-self.most // 2]) + 1)
        kept = np.nonzero(self.met >= least)[0]
        words = list(self.codes)
        self.numbers, self.lengths = self._gathered(kept)
        self.met = self.met[kept]
        self.codes = Codes()
        looked_up(self.codes, [words[i] for i in kept])
        self.codes.take_new()

    def expand(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts in one array, and how many each text has."""
        if len(self.codes) > self.most:
            self._forget()
        words, counts = flatten(texts)
        codes = looked_up(self.codes, words)
        if new := self.codes.take_new():
            numbers, lengths = self.numbers_of(new)
            self.lengths = np.append(self.lengths, lengths)
            self.numbers = np.append(self.numbers, numbers.astype(self.dtype))
        self.met = np.append(self.met, np.zeros(len(self.codes) - len(self.met), np.int64))
        self.met += np.bincount(codes, minlength=len(self.codes))
        numbers, n = self._gathered(codes)
        ends = np.concatenate(([0], np.cumsum(n)))
        return numbers, np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offsets at which runs of these lengths begin."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else counts


def sums_by_run(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of consecutive values; 0 for an empty run."""
    out = np.zeros((len(counts), *values.shape[1:]), dtype=np.float64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts_of(counts)[full], axis=0)
    return out
