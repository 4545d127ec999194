"""Exact duplicates by recipes of content-defined chunks.

A text without its white space is cut into chunks at places that its own content
decides, so that equal passages give equal chunks wherever they stand. Each chunk
gets a 64-bit identifier; the identifiers are deduplicated over the whole corpus
and verified by the chunks' SHA-256 digests, and those that two different chunks
share are replaced. Two texts are equal when their ordered lists of identifiers,
their recipes, are equal. Long texts are read once and never shuffled: only
recipes of about one number per ``MEAN_CHUNK`` bytes move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.words import utf8
from cohort_risk.session import ensure_importable, run_path

MIN_CHUNK = 2048
MEAN_CHUNK = 8192
MAX_CHUNK = 65536
#: Bytes whose windows are looked at together, which bounds memory on very long texts.
BLOCK = 1 << 20
WHITE_SPACE = b" \t\n\r\x0b\x0c"

#: ``doc_id`` goes through pandas as text, since a null would turn its column into doubles.
RECIPE_SCHEMA = ("doc_id string, text_hash long, n_chars long, text_sha256 string, "
                 "chunks array<struct<id: long, digest: binary>>")

#: One odd multiplier per position of the 16-byte window that decides a cut.
_MIX = (np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _places(text: bytes, mean: int) -> np.ndarray:
    """Ends of the 16-byte windows whose mixed sum falls under the threshold."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    mixed = np.zeros(max(0, len(data) - 15), np.uint64)
    for at, weight in enumerate(_MIX):
        mixed += data[at:at + len(mixed)] * weight
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.nonzero(mixed < np.uint64(2**64 // mean))[0] + 16


def cuts(text: bytes, low: int = MIN_CHUNK, mean: int = MEAN_CHUNK,
         high: int = MAX_CHUNK) -> list[int]:
    """Ends of the chunks of a text.

    A cut may stand behind any 16 bytes whose weighted sum falls under a threshold
    that one position in ``mean`` meets; chunks are ``low`` to ``high`` bytes long,
    the last one may be shorter. An empty text has no chunk.
    """
    if len(text) <= low:
        return [len(text)] if text else []
    places = np.concatenate([_places(text[at:at + BLOCK + 15], mean) + at
                             for at in range(0, len(text), BLOCK)])
    ends, start = [], 0
    while len(text) - start > low:
        at = np.searchsorted(places, start + low)
        end = min(int(places[at]) if at < len(places) else len(text), start + high, len(text))
        ends.append(end)
        start = end
    if start < len(text):
        ends.append(len(text))
    return ends


def recipe(text: bytes, identify: Callable[[bytes], int]) -> list[tuple[int, bytes]]:
    """Identifier and SHA-256 digest of each chunk, in order."""
    start, out = 0, []
    for end in cuts(text):
        chunk = text[start:end]
        out.append((identify(chunk), hashlib.sha256(chunk).digest()))
        start = end
    return out


def chunk_identifier(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


def exact_duplicates(docs: DataFrame,
                     identify: Callable[[bytes], int] = chunk_identifier) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays.

    White space is space, tab, line feed, carriage return, vertical tab and form
    feed; null counts as the empty text, and empty texts are equal. The row with
    the most code points in its original text stays, then the smallest ``doc_id``, null last.
    Of rows that are equal in ``doc_id`` and text, all are marked alike. Other columns
    are ignored.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the text without white space, and ``text_hash`` of the text as
    it is, to find the row again. ``identify`` gives a chunk's 64-bit identifier;
    shared ones cost time, never a wrong result.
    """
    spark = docs.sparkSession
    ensure_importable(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = [t.translate(None, WHITE_SPACE) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "n_chars": batch["n_chars"],
                "text_sha256": [hashlib.sha256(t).hexdigest() for t in plain],
                "chunks": [[{"id": i, "digest": d} for i, d in recipe(t, identify)]
                           for t in plain]})

    path = run_path(spark, "exact_dedup")
    text = utf8("text")
    (docs.select(F.col("doc_id").cast("string"), F.xxhash64(text).alias("text_hash"),
                 F.char_length(text.cast("string")).cast("long").alias("n_chars"),
                 text.alias("text"))
     .mapInPandas(read, RECIPE_SCHEMA).write.parquet(path))
    read_once = (spark.read.schema(RECIPE_SCHEMA).parquet(path)
                 .withColumn("doc_id", F.col("doc_id").cast("long")))

    shared = (read_once.select(F.explode("chunks").alias("c"))
              .groupBy("c.id").agg(F.min("c.digest").alias("one"), F.max("c.digest").alias("other"))
              .filter("one <> other").select("id"))
    listed = F.transform("chunks", lambda c: c["id"])
    recipes = read_once.withColumn("recipe", listed)
    if not shared.isEmpty():
        recipes = _with_own_identifiers(recipes, shared)
    recipes = recipes.drop("chunks")
    groups = (recipes.groupBy("recipe")
              .agg(F.min(F.struct((-F.col("n_chars")).alias("longest"),
                              F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
                   .alias("first"),
                   F.count("*").alias("group_size"))
              .select("recipe", F.col("first.doc_id").alias("keep_id"),
                      F.col("first.text_hash").alias("keep_hash"), "group_size"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                     & (F.col("text_hash") == F.col("keep_hash"))).alias("kept"),
                    "text_sha256", "text_hash"))


def _with_own_identifiers(recipes: DataFrame, shared: DataFrame) -> DataFrame:
    """Recipes of documents that hold a shared identifier, with the chunks' digests added.

    Such a recipe lists every chunk by its digest's four words; all documents that
    could equal it hold the same shared identifier and change alike.
    """
    struck = (recipes.select(F.col("doc_id").alias("struck"), F.col("text_hash").alias("struck_hash"),
                             F.explode("recipe").alias("id"))
              .join(shared, "id", "left_semi")
              .select("struck", "struck_hash", F.lit(True).alias("is_struck"))
              .distinct())
    by_digest = F.flatten(F.transform("chunks", lambda c: F.array(*[
        F.conv(F.hex(F.substring(c["digest"], 8 * n + 1, 8)), 16, -10).cast("long")
        for n in range(4)])))
    return (recipes.join(struck, recipes["doc_id"].eqNullSafe(struck["struck"])
                         & (recipes["text_hash"] == struck["struck_hash"]), "left")
            .withColumn("recipe", F.when(F.col("is_struck").isNull(), F.col("recipe"))
                        .otherwise(by_digest))
            .drop("struck", "struck_hash", "is_struck"))
