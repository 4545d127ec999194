"""Text quality by logistic regression over hashed word n-grams.

Words are runs of letters and digits or runs of other signs, in lower case; a word
in capitals is preceded by a mark, and a word that follows itself makes one and the
same pair whatever it is. Single words and pairs of neighbours are hashed
into ``2**bits`` places, and a document's features are the shares of its n-grams
that fall on each. The weights are learned by follow-the-regularised-leader
updates: every shard of a bounded labelled sample is learned in its own task, and
the shards' weights are averaged. Scoring is one sparse dot product per document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk.llm.words import WordTable, end_to_end, slices, starts_of, sums_by_run, utf8
from cohort_risk.session import ensure_importable

MOST_EXAMPLES = 20_000
SHARDS = 8

_UNIT = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")
_CAPITALS = zlib.crc32(b"\x00capitals")
_REPEATED = zlib.crc32(b"\x00repeated")


@dataclass(frozen=True)
class Settings:
    """``scale`` multiplies the shares; ``alpha``, ``beta``, ``l1`` and ``l2`` steer the updates."""

    bits: int = 20
    scale: float = 60.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 3


def _units(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for word in words:
        own = []
        for unit in _UNIT.findall(word.decode("utf-8", "replace")):
            if len(unit) > 1 and unit.isupper():
                own.append(_CAPITALS)
            own.append(zlib.crc32(unit.lower().encode("utf-8", "replace")))
        out.append(own)
    return end_to_end(out)


def unit_table() -> WordTable:
    """Replaces what stands between white space by the hashes of its words."""
    return WordTable(_units)


def ngrams(texts: list[bytes], bits: int, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Places of all single words and neighbouring pairs of each text, and how many it has."""
    units, counts = table.expand(texts)
    pairs = np.zeros_like(units)
    pairs[:-1] = (units[:-1] * 0x9E3779B1 + units[1:] * 0x85EBCA77) >> 7
    pairs[:-1][units[:-1] == units[1:]] = _REPEATED
    places = np.stack([units, pairs], axis=1) & ((1 << bits) - 1)
    used = np.ones(places.shape, bool)
    last = (starts_of(counts) + counts - 1)[counts > 0]
    used[last, 1] = False
    return places[used], np.maximum(2 * counts - 1, 0)


class Leader:
    """Follow-the-regularised-leader state of one shard."""

    def __init__(self, s: Settings) -> None:
        self.s = s
        self.z = np.zeros((1 << s.bits) + 1)
        self.n = np.zeros((1 << s.bits) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, s = self.z[at], self.s
        steep = (s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2
        return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / steep)

    def learn(self, at: np.ndarray, x: np.ndarray, y: float) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
        grown = self.n[at] + g * g
        self.z[at] += g - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.s.alpha * w
        self.n[at] = grown


def _example(places: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    at, counts = np.unique(places, return_counts=True)
    return (np.append(at, 1 << s.bits),
            np.append(counts * (s.scale / max(1, len(places))), 1.0))


def fit(examples: DataFrame, s: Settings = Settings(), shards: int = SHARDS) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` (0 or 1) of a bounded sample; the last is the bias.

    Null texts count as empty and rows without a label are ignored. Without any
    example all weights are 0, and every score is 0.5.
    """
    ensure_importable(examples.sparkSession)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "text"])
        leader, own, table = Leader(s), [], unit_table()
        for part in slices(texts := rows["text"].tolist()):
            places, counts = ngrams(texts[part], s.bits, table)
            own += [_example(p, s) for p in np.split(places, np.cumsum(counts)[:-1])]
        for _ in range(s.epochs):
            for (at, x), y in zip(own, rows["label"]):
                leader.learn(at, x, y)
        weights = leader.weights()
        at = np.nonzero(weights)[0]
        return pd.DataFrame({"place": at, "weight": weights[at]})

    text = utf8("text")
    dealt = examples.filter("label is not null").select(
        text.alias("text"), F.col("label").cast("double").alias("label"),
        F.xxhash64(text).alias("order"))
    used = dealt.withColumn("shard", F.pmod("order", F.lit(shards)))
    learned = used.groupBy("shard").applyInPandas(learn, "place long, weight double")
    weights = np.zeros((1 << s.bits) + 1)
    found = learned.groupBy("place").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    weights[found["place"].to_numpy(np.int64)] = found["weight"].to_numpy()
    return weights


def scorer(spark: SparkSession, weights: np.ndarray,
           s: Settings = Settings()) -> Callable[[Column], Column]:
    """A function of a text column, as bytes, that gives the chance of label 1."""
    ensure_importable(spark)
    model = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = unit_table()
        for batch in batches:
            texts, means = batch.tolist(), [np.zeros(0)]
            for part in slices(texts):
                places, counts = ngrams(texts[part], s.bits, table)
                means.append(sums_by_run(model.value[places], counts) / np.maximum(counts, 1))
            margin = np.concatenate(means) * s.scale + model.value[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -35, 35))))

    return chance


def score(docs: DataFrame, weights: np.ndarray, s: Settings = Settings()) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every whole text.

    A null or empty text gets the score of a document without n-grams. Every row
    gets its own score, repeated ones too. Other columns are ignored.
    """
    chance = scorer(docs.sparkSession, weights, s)
    return docs.select("doc_id", chance(utf8("text")).alias("score"))
