"""Toxicity by the nearest labelled examples.

Documents are compared by the exact cosine of their TF-IDF vectors over all words that
the examples hold. A word also weighs by how differently the two labels use it, so that a few
telling words count for more than the subject of a text; none is left out.

The examples stand in an inverted index, in blocks with the largest weight that each word has
there. A search adds up the words that can matter most. From the others' largest weights
it follows which examples, and mostly which whole blocks, can't be among the nearest; the rest
are compared in full. The neighbours vote with their similarity as weight, and votes become
chances by how often examples with such votes, their own left out, are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.words import WordTable, slices, starts_of, sums_by_run, utf8
from cohort_risk.session import ensure_importable

MOST_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Examples in a block.
BLOCK = 128
#: Words that add less than this to a similarity, together, are left to their bounds; the next
#: limit holds when more than ``MANY`` examples may still be among the nearest.
SPARE = (0.1, 0.03, 0)
MANY = 150
#: More than single precision can be wrong in a similarity.
ROUNDING = 3e-4
CALIBRATION_BINS = 20

_LETTERS = re.compile(r"[^\W\d_]+")
EVIDENCE = "array<struct<doc_id: long, similarity: double, label: int>>"


def terms_of(word: bytes) -> list[str]:
    """The words in a run of signs, in lower case."""
    return _LETTERS.findall(word.decode("utf-8", "replace").lower())


def term_table(known: np.ndarray | None = None) -> WordTable:
    """Replaces words by the hashes of the terms in them, or by their places in ``known``."""

    def numbers_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        terms = [terms_of(w) for w in words]
        counts = np.array([len(own) for own in terms], np.int64)
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for own in terms for t in own],
                          np.uint64).view(np.int64)
        if known is None:
            return hashes, counts
        places = np.searchsorted(known, hashes)
        found = np.append(known, 0)[places] == hashes
        found &= places < len(known)
        return places[found], sums_by_run(found, counts).astype(np.int64)

    return WordTable(numbers_of)


def _joined(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The values in these runs, one run after the other; for few long runs."""
    return np.concatenate([values[:0], *(values[a:b] for a, b in zip(starts.tolist(), ends.tolist()))])


class TermLists:
    """For every term some places with a value there; long lists also stand as full rows."""

    def __init__(self, begin: np.ndarray, places: np.ndarray, values: np.ndarray, width: int,
                 least: int) -> None:
        self.begin, self.places, self.values, self.width = begin, places, values, width
        long = np.flatnonzero(np.diff(begin) > least)
        self.row = np.full(len(begin) - 1, -1, np.int32)
        self.row[long] = np.arange(len(long))
        self.full = np.zeros((len(long), width), np.float32)
        for row, term in enumerate(long.tolist()):
            own = slice(begin[term], begin[term + 1])
            self.full[row, places[own]] = values[own]

    def weighted_sum(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """At every place the sum of these terms' values, times the terms' weights."""
        row = self.row[at]
        full = row >= 0
        sums = np.einsum("i,ij->j", weights[full].astype(np.float32), self.full[row[full]])
        starts, ends = self.begin[at[~full]], self.begin[at[~full] + 1]
        return sums + np.bincount(
            _joined(self.places, starts, ends),
            np.repeat(weights[~full], ends - starts) * _joined(self.values, starts, ends), self.width)


@dataclass
class Index:
    """Unit vectors of the examples, by example and by term; ``base`` is the chance without terms."""

    terms: np.ndarray    # hashes, sorted
    weights: np.ndarray  # of each term
    doc_ids: list
    labels: np.ndarray
    base: float
    bins: np.ndarray
    first: np.ndarray    # where the terms of each example begin in the next two
    at: np.ndarray
    counts: np.ndarray

    def __getstate__(self) -> dict:
        """Without what follows from the fields: it is several times as large, and only searches need it."""
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @cached_property
    def values(self) -> np.ndarray:
        """The weight of each term in its example's unit vector."""
        lengths = np.diff(self.first)
        values = (1 + np.log(self.counts, dtype=float)) * self.weights[self.at]
        norms = np.sqrt(sums_by_run(values ** 2, lengths))
        return values / np.repeat(np.maximum(norms, 1e-300), lengths)

    @cached_property
    def lists(self) -> tuple[TermLists, TermLists, np.ndarray]:
        """Weights of each term in the examples, its largest in each block, and its largest of all."""
        lengths = np.diff(self.first)
        order = np.argsort(self.at, kind="stable")
        begin = np.searchsorted(self.at[order], np.arange(len(self.terms) + 1))
        docs = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[order]
        posted = self.values[order].astype(np.float32)
        block = docs // BLOCK
        new = np.flatnonzero(np.diff(self.at[order], prepend=-1) | np.diff(block, prepend=-1))
        most = np.maximum.reduceat(posted, new) if len(new) else posted
        top = np.maximum.reduceat(posted, begin[:-1]) if len(self.terms) else posted
        n_blocks = -(-len(lengths) // BLOCK)
        return (TermLists(begin, docs, posted, n_blocks * BLOCK, len(lengths) // 16),
                TermLists(np.searchsorted(new, begin), block[new], most, n_blocks, n_blocks // 2), top)

    @cached_property
    def query(self) -> np.ndarray:
        """Room for the weights of a vector, at the places of its terms; zero between searches."""
        return np.zeros(len(self.terms))

    def vector(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct terms of a text and their weights, as a unit vector."""
        at, counts = np.unique(terms, return_counts=True)
        weights = (1 + np.log(counts)) * self.weights[at]
        return at, weights / max(np.sqrt(weights @ weights), 1e-300)

    def own_vector(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """The vector of an example."""
        own = slice(self.first[place], self.first[place + 1])
        return self.at[own], self.values[own]

    def _cosines(self, places: np.ndarray) -> np.ndarray:
        """Cosines of these examples with the vector in ``query``."""
        starts, ends = self.first[places], self.first[places + 1]
        # All terms are in range; with "clip", NumPy does not check each and is twice as fast.
        weights = self.query.take(_joined(self.at, starts, ends), mode="clip")
        return sums_by_run(weights * _joined(self.values, starts, ends), ends - starts)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS,
                skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of a vector's ``k`` nearest examples with a common term.

        Ties go by place. ``skip`` names an example that is left out.
        """
        posted, most, top = self.lists
        near, found = np.zeros(posted.width), np.arange(0)
        if skip is not None:
            near[skip] = -2
        reach = weights * top[at]
        order = np.argsort(reach)
        sums, left = np.cumsum(reach[order]), len(order)
        for spare in SPARE:
            kept = int(np.searchsorted(sums[:left], spare))
            used, left = order[kept:left], kept
            near += posted.weighted_sum(at[used], weights[used])
            blocks = near.reshape(-1, BLOCK)
            # The k-th best of the columns' best is no better than the k-th best of all.
            best = blocks.max(axis=0)
            least = max(0.0, np.partition(best, -k)[-k] - ROUNDING) if len(near) else 0.0
            more = most.weighted_sum(at[order[:left]], weights[order[:left]])
            open_ = np.flatnonzero(blocks.max(axis=1) + more >= least)
            row, column = np.nonzero((blocks[open_] + more[open_, None] >= least) & (blocks[open_] > -1))
            found = open_[row] * BLOCK + column
            if len(found) <= MANY:
                break
        found = found[found < len(self.labels)]

        self.query[at] = weights
        found = found[np.argsort(-near[found])]
        found, rest = found[:2 * k], found[2 * k:]
        scores = self._cosines(found)
        if len(rest):
            least = np.partition(scores, -k)[-k] - ROUNDING
            rest = rest[near[rest] + more[rest // BLOCK] >= least]
            found, scores = np.append(found, rest), np.append(scores, self._cosines(rest))
        self.query[at] = 0
        order = np.lexsort((found, -scores))[:k]
        order = order[scores[order] > 0]
        return found[order], scores[order]

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by similarity, with one vote for the base rate."""
        return float((scores @ self.labels[found] + self.base * 0.5) / (scores.sum() + 0.5))

    def chance(self, votes: np.ndarray) -> np.ndarray:
        edges = (np.arange(CALIBRATION_BINS) + 0.5) / CALIBRATION_BINS
        return np.interp(votes, edges, self.bins)


def term_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Inverse document frequency times the size of the log ratio between the labels.

    ``toxic`` and ``clean`` count the examples of each label that have a term.
    """
    idf = np.log((n_toxic + n_clean + 1) / (toxic + clean + 1)) + 1
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return idf * np.abs(ratio)


def build_index(doc_ids: list, labels: np.ndarray, hashes: list[np.ndarray],
                counts: list[np.ndarray]) -> Index:
    """An index of labelled examples, given the distinct terms of each and how often it has them."""
    n, n_toxic = len(labels), int(labels.sum())
    lengths = np.array([len(own) for own in hashes], np.int64)
    first = np.concatenate(([0], np.cumsum(lengths)))
    terms, at = np.unique(np.concatenate([*hashes, np.zeros(0, np.int64)]), return_inverse=True)
    at = at.astype(np.int32)
    docs = np.repeat(np.arange(n, dtype=np.int32), lengths)
    having = np.bincount(at, minlength=len(terms))
    toxic = np.bincount(at[labels[docs] == 1], minlength=len(terms))
    weights = term_weights(toxic, having - toxic, n_toxic, n - n_toxic)
    times = np.concatenate([*counts, np.ones(1, np.int64)])
    times = times[:-1].astype(np.min_scalar_type(times.max()))

    share = (n_toxic + 0.5) / (n + 1)
    base = (labels[lengths == 0].sum() + share) / ((lengths == 0).sum() + 1)
    index = Index(terms, weights, doc_ids, labels.astype(float), float(base), np.zeros(0), first, at,
                  times)
    return index


def calibrate(index: Index, votes: np.ndarray, labels: np.ndarray) -> None:
    """Sets the chances that go with the examples' votes."""
    place = np.minimum((votes * CALIBRATION_BINS).astype(int), CALIBRATION_BINS - 1)
    seen = np.bincount(place, minlength=CALIBRATION_BINS)
    hits = np.bincount(place, weights=labels, minlength=CALIBRATION_BINS)
    middle = (np.arange(CALIBRATION_BINS) + 0.5) / CALIBRATION_BINS
    index.bins = np.maximum.accumulate((hits + 2 * middle) / (seen + 2))


def fit(examples: DataFrame) -> Index:
    """The index of a bounded sample of ``doc_id``, ``text`` and ``label`` (0 or 1).

    The searches for the examples' own neighbours are shared out among the tasks.
    Rows without a label take no part. Without examples every text gets the same chance.
    """
    ensure_importable(examples.sparkSession)

    def example_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = term_table()
        for batch in batches:
            texts, own = batch["text"].tolist(), []
            for part in slices(texts):
                terms, counts = table.expand(texts[part])
                own += [np.unique(t, return_counts=True)
                        for t in np.split(terms, np.cumsum(counts)[:-1])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "terms": [t.astype("<i8").tobytes() for t, _ in own],
                                "counts": [n.astype("<i4").tobytes() for _, n in own]})

    rows = (examples.filter("label is not null")
            .select(F.col("doc_id").cast("string"), utf8("text").alias("text"),
                    F.col("label").cast("int").alias("label"))
            .mapInPandas(example_terms, "doc_id string, label int, terms binary, counts binary")
            .toPandas().sort_values(["doc_id", "label", "terms", "counts"]))
    index = build_index([None if i is None else int(i) for i in rows["doc_id"]],
                        rows["label"].to_numpy(np.int64), [np.frombuffer(t, "<i8") for t in rows["terms"]],
                        [np.frombuffer(n, "<i4") for n in rows["counts"]])
    spark = examples.sparkSession
    model = spark.sparkContext.broadcast(index)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = model.value
        for batch in batches:
            own = [i for i in batch["id"].tolist() if index.first[i] < index.first[i + 1]]
            yield pd.DataFrame({"vote": [index.vote(*index.nearest(*index.own_vector(i), skip=i))
                                         for i in own], "label": index.labels[own]})

    tasks = max(1, min(len(rows) // 100, 4 * spark.sparkContext.defaultParallelism))
    votes = spark.range(0, len(rows), 1, tasks).mapInPandas(vote, "vote double, label double").toPandas()
    calibrate(index, votes["vote"].to_numpy(float), votes["label"].to_numpy(float))
    return index


def score(docs: DataFrame, index: Index) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (the three nearest examples) for every whole text.

    Texts without any term of the examples, null and empty ones included, get the share
    of toxic examples among such texts, and no evidence. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    model = spark.sparkContext.broadcast(index)

    @F.pandas_udf(f"score double, evidence {EVIDENCE}")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = model.value
        table = term_table(index.terms)
        for batch in batches:
            texts = batch.tolist()
            scores, evidence = np.full(len(texts), index.base), [[] for _ in texts]
            for part in slices(texts):
                terms, counts = table.expand(texts[part])
                starts = starts_of(counts)
                for i in np.nonzero(counts)[0]:
                    found, near = index.nearest(*index.vector(terms[starts[i]:starts[i] + counts[i]]))
                    scores[part.start + i] = index.chance(index.vote(found, near))
                    evidence[part.start + i] = [
                        {"doc_id": index.doc_ids[f], "similarity": float(s),
                         "label": int(index.labels[f])} for f, s in zip(found[:3], near)]
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return docs.select("doc_id", read(utf8("text")).alias("r")).select("doc_id", "r.*")
