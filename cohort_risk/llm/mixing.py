"""Mixing sources to target weights by pivotal rounding.

Each source gets a target number of words. Its documents then have an expected
number of copies, the same for all of them, whose fraction must become 0 or 1 for
each document. Pivotal rounding pairs two open fractions and moves words from one
document to the other, in a random direction, until one of them is whole. The
expected copies stay as they were, and the words of the source stay exact.

Pairs are folded in blocks of about ``BLOCK`` documents; the one document that each
block leaves open goes to the next level, until every source has one left. A source
of any size is thus spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_risk.session import checkpoint_root

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK = 512
SEED = 20

_ITEM = "struct<doc_id: bigint, size: bigint, p: double>"


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")),
                      F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float],
                   most: float) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` in words.

    Sources in order of their names by code point, null last, take the weights in
    turn and share ``share`` times all words. None gets more than ``most`` times
    its own words; the excess goes to the others by weight. A target is then the
    smaller of that limit and weight times a common level, which is the largest of
    the levels at which the sources with the lowest limits are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "place")
    everything = Window.partitionBy()
    turn = (F.col("place") - 1) % len(weights)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count("*").alias("documents"))
            .withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (turn + 1).cast("int")))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("full", F.sum("limit").over(by_limit) - F.col("limit"))
            .withColumn("open_weight", F.sum("weight").over(everything)
                        - F.sum("weight").over(by_limit) + F.col("weight"))
            .withColumn("level", F.max((share * F.sum("source_size").over(everything)
                                        - F.col("full")) / F.col("open_weight")).over(everything))
            .select("source", "source_size", "documents",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def _uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _whole(p: Column) -> Column:
    return F.when(F.abs(p - F.round(p)) < 1e-9, F.round(p)).otherwise(p)


def _paired(state: Column, item: Column, seed: int) -> Column:
    """Move words between the open document and the next until one of them is whole."""
    held = state["held"]
    up = F.least((1 - held["p"]) * held["size"], item["p"] * item["size"])
    down = F.least(held["p"] * held["size"], (1 - item["p"]) * item["size"])
    chance = _uniform(held["doc_id"], item["doc_id"], F.lit(seed))

    def moved(words: Column) -> Column:
        return F.struct(
            F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"),
                     _whole(held["p"] + words / held["size"]).alias("p")).alias("one"),
            F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"),
                     _whole(item["p"] - words / item["size"]).alias("p")).alias("other"))

    def settled(pair: Column) -> Column:
        one_done = pair["one"]["p"].isin(0.0, 1.0)
        return F.struct(
            F.when(one_done, pair["other"]).otherwise(pair["one"]).alias("held"),
            F.concat(state["done"], F.array(
                F.when(one_done, pair["one"]).otherwise(pair["other"]))).alias("done"))

    return _let(_let(F.struct(up.alias("up"), down.alias("down")),
                     lambda t: F.when(chance * (t["up"] + t["down"]) < t["down"], t["up"])
                     .otherwise(-t["down"])),
                lambda words: _let(moved(words), settled))


def _rounded(open_items: DataFrame, seed: int) -> DataFrame:
    """One row per source and block: the documents settled in it, and the one held open."""
    start = F.struct(F.col("items")[0].alias("held"),
                     F.array().cast(f"array<{_ITEM}>").alias("done"))
    return (open_items.groupBy("source", "block")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.xxhash64("item.doc_id", F.lit(seed)).alias("order"), "item"))).alias("ordered"))
            .withColumn("items", F.transform("ordered", lambda x: x["item"]))
            .select("source", F.aggregate(F.expr("slice(items, 2, size(items))"), start,
                                          lambda state, item: _paired(state, item, seed))
                    .alias("state"))
            .select("source", "state.held", "state.done"))


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS,
        most: float = 2.0, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per ``doc_id`` and source: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (the source's words in the mix), ``copies`` (whole copies
    taken) and ``part`` (share of one more copy, not 0 for at most one document of a
    source, so that the source meets its target to the word), and ``taken`` (words
    with repeats).

    The same rows and ``seed`` give the same mix. Rows that repeat a ``doc_id`` within a
    source count as one document of their joint size. Texts that are null or hold no
    word have size 0 and no copies. A null source or ``doc_id`` is one like any other. An
    empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    sizes = (docs.select("doc_id", F.col("source").cast("string").alias("source"),
                         word_count("text").alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint())
    targets = source_targets(sizes, share, weights, most).checkpoint()
    drawn = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
             .drop(targets["source"])
             .withColumn("expected", _whole(F.when(F.col("size") > 0,
                                                   F.col("target") / F.col("source_size"))
                                            .otherwise(0.0)))
             .withColumn("p", F.col("expected") - F.floor("expected")))

    largest = targets.agg(F.max("documents")).first()[0] or 0
    level = (drawn.filter("p > 0")
             .select("source", F.struct("doc_id", "size", "p").alias("item"),
                     F.ceil(F.col("documents") / BLOCK).alias("blocks")))
    settled = None
    while largest > 0:
        blocks = F.pmod(F.xxhash64("item.doc_id", F.lit(seed + 1)), F.col("blocks"))
        count = level.groupBy("source").agg(F.max("blocks").alias("blocks"))
        done = _rounded(level.withColumn("block", blocks), seed).checkpoint()
        rows = done.select("source", F.explode("done").alias("item"))
        settled = rows if settled is None else settled.unionByName(rows)
        last = largest <= BLOCK
        if last:
            settled = settled.unionByName(done.select("source", F.col("held").alias("item")))
            break
        largest = -(-largest // BLOCK)
        level = (done.join(count, done["source"].eqNullSafe(count["source"])).drop(count["source"])
                 .select("source", F.col("held").alias("item"),
                         F.ceil(F.col("blocks") / BLOCK).alias("blocks")))
    result = drawn
    if settled is not None:
        extra = settled.select(F.col("source").alias("of"), F.col("item.doc_id").alias("id"),
                               F.col("item.p").alias("extra"))
        result = drawn.join(extra, F.col("doc_id").eqNullSafe(F.col("id"))
                            & F.col("source").eqNullSafe(F.col("of")), "left")
    else:
        result = drawn.withColumn("extra", F.lit(None).cast("double"))
    extra = F.coalesce("extra", F.lit(0.0))
    return (result
            .withColumn("copies", (F.floor("expected") + F.floor(extra)).cast("int"))
            .withColumn("part", extra - F.floor(extra))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "part",
                    (F.col("copies") * F.col("size")
                     + F.round(F.col("part") * F.col("size"))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, mixed: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, whole copies only.

    The one document of a source that the mix would take in part gets one more copy
    with that chance. Columns of ``docs`` stay as they are.
    """
    more = (_uniform(F.col("doc_id"), F.lit(seed + 2)) < F.col("part")).cast("int")
    taken = (mixed.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
                          (F.col("copies") + more).alias("__copies")).filter("__copies > 0"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["__id"])
                      & docs["source"].cast("string").eqNullSafe(taken["__source"]))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[docs[f"`{c}`"] for c in docs.columns]))
