"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in few bits, and a group is everything reachable by links.

Finding the links without comparing all pairs: a fingerprint is cut into three
segments of at most 22 bits. Of three wrong bits, two segments have at most one
each. The binary Golay code places every 23-bit word within three bits of exactly
one codeword, so a segment falls on one codeword, and the segments that differ
from it in one bit fall on one of at most six. A fingerprint is therefore stored
under the codeword pairs of its segments, three keys in all, and looked for under
the few pairs that its neighbours can have. Whatever meets there is verified by
counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.components import components
from cohort_risk.llm.words import slices, utf8
from cohort_risk.session import ensure_importable, run_path

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> list[int]:
    """Hash of every run of ``size`` words, repeats included; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(joined, HASH_SEED)]
    return [digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1:])]


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """A bit is set where more than half of the shingle hashes have it; 0 without words."""
    hashes = np.array(shingle_hashes(text, size), dtype="<u8")
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of each 23-bit word, as a polynomial, by the generator."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return left


def _corrections() -> np.ndarray:
    """For every remainder, the up to three wrong bits that explain it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4)
                       for bits in combinations(range(23), n)], dtype=np.int64)
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(errors)] = errors
    return table


_CORRECTIONS = _corrections()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number, 0 to 4095, of the codeword nearest to each 23-bit word."""
    return (words ^ _CORRECTIONS[_remainder(words)]) >> 11


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    unsigned = prints.view(np.uint64)
    return [((unsigned >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
            for at, width in SEGMENTS]


def stored_keys(prints: np.ndarray) -> np.ndarray:
    """The three keys that each fingerprint is stored under."""
    own = [codeword_index(s) for s in _segments(prints)]
    return np.stack([(n << 24) | (own[a] << 12) | own[b]
                     for n, (a, b) in enumerate(combinations(range(3), 2))], axis=1)


def _near_indices(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and codeword number for every word at most one bit from each segment, distinct."""
    flips = np.array([0, *(1 << b for b in range(width))], dtype=np.int64)
    found = np.sort(codeword_index(segment[:, None] ^ flips), axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(first)[0], found[first]


def sought_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key for every key under which a fingerprint within three bits may be stored."""
    near = [_near_indices(s, width) for s, (_, width) in zip(_segments(prints), SEGMENTS)]
    rows, keys = [], []
    for n, (a, b) in enumerate(combinations(range(3), 2)):
        pairs = pd.merge(pd.DataFrame({"row": near[a][0], "a": near[a][1]}),
                         pd.DataFrame({"row": near[b][0], "b": near[b][1]}), on="row")
        rows.append(pairs["row"].to_numpy())
        keys.append((n << 24) | (pairs["a"].to_numpy() << 12) | pairs["b"].to_numpy())
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    ensure_importable(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, size) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                "fingerprint": prints.view(np.int64)})

    # A null would turn the column of identifiers into doubles, so they pass as text.
    text = utf8("text")
    return (docs.select(F.col("doc_id").cast("string"), F.xxhash64(text).alias("text_hash"),
                        text.alias("text"))
            .mapInPandas(read, "doc_id string, text_hash long, fingerprint long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` of every document.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two
    documents link when their fingerprints differ in at most ``most_bits`` bits (3
    at most); ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included, null last. A null or empty text has fingerprint zero and links
    like any other. One document of each group is ``kept``, the one with that ``doc_id``;
    of rows that repeat it, those with the smallest ``text_hash``. Every row is returned,
    repeated ones too. Other columns are ignored.

    Equal fingerprints are one node of the graph, so copies are never paired. The
    fingerprints are written once under the session's checkpoint folder.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")
    spark = docs.sparkSession
    path = run_path(spark, "simhash")
    fingerprints(docs, size).write.parquet(path)
    printed = spark.read.parquet(path)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = printed.groupBy("fingerprint").agg(F.min(row).alias("first"))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = stored_keys(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"key": keys.ravel(),
                                "b": np.repeat(batch["fingerprint"].to_numpy(), 3)})

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 2000):
                own = batch.iloc[part:part + 2000]
                rows, keys = sought_keys(own["fingerprint"].to_numpy())
                yield pd.DataFrame({"key": keys, "a": own["fingerprint"].to_numpy()[rows]})

    prints = nodes.select("fingerprint")
    links = (prints.mapInPandas(seek, "key long, a long")
             .join(prints.mapInPandas(store, "key long, b long"), "key")
             .filter((F.col("a") < F.col("b"))
                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)))
    linked = components(links.select("a", "b")).withColumnRenamed("node", "fingerprint")
    groups = (linked.join(nodes, "fingerprint").groupBy("component")
              .agg(F.min("first").alias("of_group")))
    grouped = (nodes.join(linked.join(groups, "component"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("of_group", "first").alias("first")))
    return (printed.join(grouped, "fingerprint")
            .select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
                    (row == F.col("first")).alias("kept"),
                    "text_hash"))
