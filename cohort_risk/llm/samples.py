"""Choosing rows of documents: bounded labelled samples, held-out shares, rows to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.words import utf8


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    seed: int = 17) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents.

    The sample is the same on every run: the rows whose hashed ``doc_id`` comes
    first. It is drawn from the labels alone, so its rows are few and small enough
    to send to every task, and the texts are not shuffled. Rows without a label take
    no part.
    """
    drawn = (labels.filter(F.col(label).isNotNull())
             .select("doc_id", F.col(label).alias("label"))
             .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def share_held_out(key: str, modulus: int, remainder: int):
    """Whether a row's key, as text, falls on this remainder of its CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus == remainder


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_hash``, once each.

    Columns stay as they are. Texts are shuffled once, by the two keys.
    """
    named = kept.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    hashed = docs.withColumn("__text", F.xxhash64(utf8("text")))
    return (hashed.join(named, F.col("doc_id").eqNullSafe(F.col("__id"))
                        & (F.col("__text") == F.col("__hash")), "left_semi")
            .dropDuplicates(["doc_id", "__text"]).drop("__text"))
