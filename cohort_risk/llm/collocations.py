"""Phrases whose words belong together, the best of each language.

A phrase is scored by its own count against the counts of the two parts that a cut makes
of it, at the cut that gives the least. Words are counted first, then pairs of frequent
words, then longer phrases whose neighbouring pairs are all frequent. What is counted is
numbered by 64-bit checksums of the words, which are proven to differ.

The search grows phrases from pairs. A phrase with ``a`` occurrences that begins with a
word of ``f`` can't score more than with ``a`` occurrences for its last part, and neither
can any that begins with it: this bound comes from the counts of prefixes alone. The
phrases with the best bounds are scored first and make way for their extensions, until no
bound is left that reaches the last place of a language. No language and no phrase is
gathered in one task.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_risk.llm.spans import LOWER, SpanCrc, byte_classes, joined_lines, parts_of, word_spans
from cohort_risk.llm.words import utf8
from cohort_risk.session import ensure_importable, run_path

SPACE, BREAK = 1, 2
CLASSES = byte_classes({SPACE: b" \t", BREAK: b".,;:!?\n\x0b\x0c\r"})
SLICE_BYTES = 1_000_000
POLYNOMIAL = 0xC96C5795D7870F42
#: Bits of the table that tells frequent words and pairs from most others.
FILTER_BITS = 26
UNKNOWN = "und"

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Settings:
    """Phrases of 2 to 4 words with ``least`` occurrences; ``share`` is in percent.

    A phrase gives way to a longer one that holds it and has this share of its count.
    ``number_bits`` is the length of the numbers that stand for words.
    """

    least: int = 30
    share: int = 80
    limit: int = 2000
    scale: int = 2_000_000
    number_bits: int = 64


def places(lang: str, *keys: np.ndarray) -> np.ndarray:
    """Where a language's words, or pairs of words, stand in the filter."""
    mixed = np.uint64(zlib.crc32(lang.encode()))
    for key in keys:
        mixed = (mixed ^ key.view(np.uint64)) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _ODD >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def filter_of(table: DataFrame, keys: list[str]) -> np.ndarray:
    """A bit for every place that a row of the table has, in bytes; their number is fixed."""
    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                at = places(lang, *(own[k].to_numpy(np.int64) for k in keys))
                yield pd.DataFrame({"slot": at >> 6, "bits": np.int64(1) << (at & 63)})

    found = (table.select("lang", *keys).mapInPandas(bits, "slot long, bits long")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set."""
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def tallied(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one row for each run of equal rows, and its length, once sorted by a mix.

    Equal rows may in rare cases make several runs; the counts still add up.
    """
    mixed = columns[0]
    for column in columns[1:]:
        mixed = mixed * np.int64(-7046029254386353131) + column
    order = np.argsort(mixed)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[order[1:]] != c[order[:-1]] for c in columns])
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _read(docs: DataFrame, seed: int, number_bits: int, schema: str,
          rows_of: Callable[[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """``rows_of`` gets the words of texts of one language: the language, the bytes, starts,
    lengths and keys of the words, and whether each follows the one before it in a piece."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        crc = SpanCrc(POLYNOMIAL, 64, seed)
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for part in parts_of(own["text"].tolist(), CLASSES == BREAK, SLICE_BYTES):
                    data = LOWER[joined_lines(part)[0]]
                    kind = CLASSES[data]
                    starts, lengths = word_spans(kind == 0)
                    breaks = np.cumsum(kind == BREAK)[starts]
                    follows = np.diff(breaks, prepend=-1) == 0
                    keys = (crc.of(data, starts, lengths) >> np.uint64(64 - number_bits)).view(np.int64)
                    yield pd.DataFrame(rows_of(lang, data, starts, lengths, keys, follows)
                                       ).assign(lang=lang)

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        utf8("text").alias("text"))
            .mapInPandas(read, schema))


def _word_rows(lang, data, starts, lengths, keys, follows) -> dict:
    first, counts = tallied(keys)
    text = data.tobytes()
    words = [text[a:a + n] for a, n in zip(starts[first].tolist(), lengths[first].tolist())]
    # A row without a word has the number of all words.
    return {"w1": np.append(keys[first], 0), "word": [*words, None], "a": np.append(counts, len(keys))}


def frequent_words(docs: DataFrame, s: Settings, path: str) -> tuple[DataFrame, int]:
    """``lang``, ``w1`` (a number), ``word`` and ``a``, and the seed that gives the numbers.

    The row of each language without a word counts all its words. A seed that gives a
    frequent word the number of another one is replaced by the next.
    """
    spark = docs.sparkSession
    for seed in itertools.count():
        read = _read(docs, seed, s.number_bits, "lang string, w1 long, word binary, a long", _word_rows)
        (read.withColumn("word", F.col("word").cast("string"))
         .groupBy("lang", "w1", F.col("word").isNull().alias("is_total"))
         .agg(F.sum("a").alias("a"), F.min("word").alias("word"), F.max("word").alias("other"))
         .filter((F.col("a") >= s.least) | F.col("is_total")).write.parquet(f"{path}/words-{seed}"))
        words = spark.read.parquet(f"{path}/words-{seed}")
        if words.filter("word <> other").isEmpty():
            return words.drop("other", "is_total"), seed


def phrase_counts(docs: DataFrame, s: Settings, path: str) -> tuple[DataFrame, DataFrame]:
    """Frequent words as ``frequent_words`` has them, and all frequent phrases of 1 to 4 words.

    The latter have ``lang``, ``words`` (an array of numbers) and ``a``.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    words, seed = frequent_words(docs, s, path)
    known = spark.sparkContext.broadcast(filter_of(words.filter("word is not null"), ["w1"]))

    def pair_rows(lang, data, starts, lengths, keys, follows) -> dict:
        frequent = has(known.value, places(lang, keys))
        at = np.flatnonzero(follows[1:] & frequent[1:] & frequent[:-1])
        first, counts = tallied(keys[at], keys[at + 1])
        return {"w1": keys[at[first]], "w2": keys[at[first] + 1], "a": counts}

    (_read(docs, seed, s.number_bits, "lang string, w1 long, w2 long, a long", pair_rows)
     .groupBy("lang", "w1", "w2").agg(F.sum("a").alias("a")).filter(F.col("a") >= s.least)
     .write.parquet(f"{path}/pairs"))
    pairs = spark.read.parquet(f"{path}/pairs")
    linked = spark.sparkContext.broadcast(filter_of(pairs, ["w1", "w2"]))

    def longer_rows(lang, data, starts, lengths, keys, follows) -> dict:
        at = np.flatnonzero(follows[1:])
        at = at[has(linked.value, places(lang, keys[at], keys[at + 1]))]
        link = np.zeros(len(keys) + 2, bool)
        link[at] = True
        at = at[link[at + 1]]
        # A fourth word that isn't linked to the third counts as none.
        goes_on = link[at + 2]
        fourth = np.where(goes_on, keys[np.minimum(at + 3, len(keys) - 1)], 0)
        first, counts = tallied(keys[at], keys[at + 1], keys[at + 2], fourth, goes_on)
        at = at[first]
        return {"w1": keys[at], "w2": keys[at + 1], "w3": keys[at + 2], "w4": fourth[first],
                "four": goes_on[first], "a": counts}

    three = F.array("w1", "w2", "w3")
    schema = "lang string, w1 long, w2 long, w3 long, w4 long, four boolean, a long"
    (_read(docs, seed, s.number_bits, schema, longer_rows)
     .select("lang", "a", F.explode(F.when(F.col("four"), F.array(three, F.array("w1", "w2", "w3", "w4")))
                                    .otherwise(F.array(three))).alias("words"))
     .groupBy("lang", "words").agg(F.sum("a").alias("a")).filter(F.col("a") >= s.least)
     .write.parquet(f"{path}/longer"))
    longer = spark.read.parquet(f"{path}/longer")
    single = words.filter("word is not null").select("lang", F.array("w1").alias("words"), "a")
    return words, (single.unionByName(pairs.select("lang", F.array("w1", "w2").alias("words"), "a"))
                   .unionByName(longer))


HEAD, TAIL = "slice(words, 1, size(words) - 1)", "slice(words, 2, size(words) - 1)"


def lowest_cuts(batch: DataFrame, phrases: DataFrame, s: Settings) -> DataFrame:
    """Adds ``cut``, the lowest score of each phrase with the counts of the parts that give it."""
    part = lambda name: phrases.select("lang", F.col("words").alias(name), F.col("a").alias(name[0]))
    cuts = (batch.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .withColumn("left", F.expr("slice(words, 1, k)"))
            .withColumn("right", F.expr("slice(words, k + 1, size(words) - k)"))
            .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]))
    score = F.expr(f"cast({s.scale} as decimal(9, 0)) * a div (l + r)").alias("score")
    return cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))


def survivors(batch: DataFrame, phrases: DataFrame, s: Settings) -> DataFrame:
    """The phrases that don't make way for one with another word before or behind them.

    A still longer phrase is no more frequent than the one within it, so it needs no look.
    """
    longer = (phrases.filter("size(words) > 2")
              .select("lang", F.explode(F.array(F.expr(HEAD), F.expr(TAIL))).alias("words"),
                      F.col("a").alias("rival")))
    rivals = longer.groupBy("lang", "words").agg(F.max("rival").alias("rival"))
    return (batch.join(rivals, ["lang", "words"], "left")
            .filter(F.coalesce(100 * F.col("rival") < s.share * F.col("a"), F.lit(True)))
            .drop("rival"))


def nth_best(table: DataFrame, value: str, n: int) -> DataFrame:
    """The ``n``-th largest value of each language that has so many."""
    order = Window.partitionBy("lang").orderBy(F.desc(value))
    return (table.select("lang", F.col(value).alias("least"), F.row_number().over(order).alias("place"))
            .filter(F.col("place") == n).drop("place"))


def best_phrases(phrases: DataFrame, s: Settings, path: str) -> DataFrame:
    """``lang``, ``words``, ``a`` and ``cut`` of all phrases that may be among the best ``s.limit``.

    Best first: every step scores the phrases of the frontier with the best bounds and puts
    those in their place that have one word more. Once a language has ``s.limit`` phrases,
    what can't reach the last of them leaves the frontier.
    """
    spark = phrases.sparkSession
    first = phrases.filter("size(words) = 1").select("lang", F.expr("words[0]").alias("w1"),
                                                     F.col("a").alias("f"))
    bound = F.expr(f"cast({s.scale} as decimal(9, 0)) * a div (f + a)")
    nodes = (phrases.filter("size(words) > 1").withColumn("w1", F.expr("words[0]"))
             .join(first, ["lang", "w1"]).select("lang", "words", "a", bound.alias("bound")))
    frontier, settled, at_once = nodes.filter("size(words) = 2"), None, 2 * s.limit
    for step in itertools.count():
        frontier.write.parquet(f"{path}/frontier-{step}")
        frontier = spark.read.parquet(f"{path}/frontier-{step}")
        if frontier.isEmpty():
            return settled
        best = nth_best(frontier, "bound", at_once)
        if settled is not None:
            reached = nth_best(settled, "cut.score", s.limit)
            frontier = frontier.join(reached, "lang", "left").filter(
                F.coalesce(F.col("bound") >= F.col("least"), F.lit(True))).drop("least")
            best = best.join(reached, "lang", "left_anti")
        now = F.coalesce(F.col("bound") >= F.col("least"), F.lit(True))
        open_ = frontier.join(best, "lang", "left").withColumn("now", now).drop("least")
        batch = open_.filter("now")
        done = survivors(lowest_cuts(batch, phrases, s), phrases, s)
        done.write.parquet(f"{path}/settled/step={step}")
        settled = spark.read.parquet(f"{path}/settled").drop("step")
        grown = nodes.filter("size(words) > 2").withColumn("parent", F.expr(HEAD)).join(
            batch.select("lang", F.col("words").alias("parent")), ["lang", "parent"], "left_semi")
        frontier = open_.filter("not now").drop("now").unionByName(grown.drop("parent"))
        at_once *= 4
    return settled


def collocations(docs: DataFrame, s: Settings = Settings()) -> DataFrame:
    """The ``s.limit`` phrases of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text is empty, a
    null language is ``und``. Repeated rows count each. Ties go by count, then by phrase. A
    language without frequent phrases has no row.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts
    of its parts), ``n`` (words of the language) and ``score``. Counts are written once under
    the session's checkpoint folder.
    """
    path = run_path(docs.sparkSession, "collocations")
    words, phrases = phrase_counts(docs, s, path)
    found = best_phrases(phrases, s, path)
    if found is None:
        found = phrases.limit(0).withColumn("cut", F.expr(
            "struct(a as score, 1 as k, a as l, a as r)"))
    reached = nth_best(found, "cut.score", s.limit)
    found = found.join(reached, "lang", "left").filter("least is null or cut.score >= least")
    named = (found.select("lang", "words", "a", "cut", F.posexplode("words").alias("at", "w1"))
             .join(words.filter("word is not null").drop("a"), ["lang", "w1"])
             .groupBy("lang", "words", "a", "cut")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
             .withColumn("phrase", F.array_join("spelt.word", " ")))
    totals = words.filter("word is null").select("lang", F.col("a").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= s.limit)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    "n", "cut.score"))
