"""Drawing documents that resemble a target collection.

Words, or runs of up to ``most_words`` of them, fall into a fixed number of buckets by
their CRC-32. A bucket gains the log ratio between its shares of the target and of all
documents, each with one more feature a bucket; a document weighs the sum of the gains of
its features. With Gumbel noise added to the weights, the documents with the highest
scores are a sample without replacement in proportion to the weights.

Both passes over the texts keep one array of bucket counts or gains a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_risk.functions.ranking import running_totals
from cohort_risk.llm.spans import LOWER, SpanCrc, byte_classes, joined_lines, word_spans
from cohort_risk.llm.words import slices, sums_by_run, utf8
from cohort_risk.session import ensure_importable

#: ASCII letters and digits and whatever lies outside ASCII make up words.
IN_WORD = byte_classes({1: b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
                           + bytes(range(128, 256))}).astype(bool)
SLICE_BYTES = 250_000


@dataclass(frozen=True)
class Settings:
    """``share`` is in percent of the documents with at least ``least_words`` words."""

    most_words: int = 1
    buckets: int = 10_000
    least_words: int = 20
    share: int = 10
    seed: int = 2024


def features(texts: list[bytes], crc: SpanCrc,
             s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the features of all texts, how many each text has, and its words."""
    data, begins = joined_lines(texts)
    inside = IN_WORD[data]
    # One byte behind each word stays, as the space that joins it to the next one.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    places = np.cumsum(kept) - kept
    begins = places[begins]
    data = np.where(inside, LOWER[data], np.uint8(32))[kept]
    starts, lengths = word_spans(data != 32)
    text = np.searchsorted(begins, starts, side="right") - 1
    words = np.bincount(text, minlength=len(texts))
    found, owner = [], []
    for more in range(min(s.most_words, len(starts))):
        last = slice(more, None)
        one = text[:len(text) - more] == text[last]
        first = starts[:len(starts) - more][one]
        found.append(crc.of(data, first, (starts[last] + lengths[last])[one] - first) % s.buckets)
        owner.append(text[last][one])
    if len(found) == 1:
        return found[0].astype(np.int64), words, words
    owner = np.concatenate([np.zeros(0, np.int64), *owner])
    order = np.argsort(owner, kind="stable")
    return (np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)[order],
            np.bincount(owner, minlength=len(texts)), words)


def bucket_counts(texts: DataFrame, s: Settings = Settings()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ensure_importable(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        crc, counts = SpanCrc(), np.zeros(s.buckets, np.int64)
        for batch in batches:
            own = batch["text"].tolist()
            for part in slices(own, SLICE_BYTES):
                counts += np.bincount(features(own[part], crc, s)[0], minlength=s.buckets)
        yield pd.DataFrame({"bucket": np.arange(s.buckets), "n": counts})

    found = (texts.select(utf8("text").alias("text")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(s.buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the buckets' shares, rounded down."""
    own, other = (int(counts.sum()) + len(counts) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * other)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, s: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words`` and ``weight`` of every document."""
    spark = docs.sparkSession
    ensure_importable(spark)
    model = spark.sparkContext.broadcast(gain)

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        crc = SpanCrc()
        for batch in batches:
            texts, rows = batch.tolist(), [np.zeros((3, 0), np.int64)]
            for part in slices(texts, SLICE_BYTES):
                buckets, counts, words = features(texts[part], crc, s)
                sums = sums_by_run(model.value[buckets], counts)
                rows.append(np.stack([counts, words, sums.astype(np.int64)]))
            yield pd.DataFrame(np.concatenate(rows, axis=1).T,
                               columns=["n_features", "n_words", "weight"])

    return docs.select("doc_id", weighed(utf8("text")).alias("w")).select("doc_id", "w.*")


def noise(key: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, the same for a key on every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Weights of all documents, and the rank of those drawn to resemble ``target``.

    Both tables need ``text``, and ``docs`` a ``doc_id``; other columns are ignored. Null
    texts are empty: they have no feature and weigh 0. Ties go by ``doc_id``, null last; rows
    that repeat one are drawn each. An empty target gives all buckets an equal share of it.

    Returns ``doc_id``, ``n_features``, ``n_words``, ``weight``, ``score`` and ``rank`` (from
    1, null for documents not drawn). Ranks come from a sort over all tasks.
    """
    weighed = weigh(docs, gains(bucket_counts(docs, s), bucket_counts(target, s)), s)
    scored = weighed.withColumn("score", F.col("weight") + noise("doc_id", s.seed)).checkpoint()
    able = F.col("n_words") >= s.least_words
    drawn = scored.filter(able).count() * s.share // 100
    ranked = running_totals(
        scored.filter(able).select("*", (-F.col("score")).alias("down"), F.lit(1).alias("one"),
                                   F.col("doc_id").isNull().alias("last")),
        [], ["down", "last", "doc_id"], ["one"])
    rank = F.col("before_one") + 1
    out = ranked.select(*scored.columns, F.when(rank <= drawn, rank).cast("long").alias("rank"))
    return out.unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
