"""Nearest vectors by inner product, with a tree of cluster centres.

A tree of k-means centres is fitted on a bounded sample, and every vector is filed
under the leaf that its descent reaches. A query visits leaves best-bin-first: a
priority queue holds the nodes met so far, and the one whose centre is nearest is
opened next. How many leaves a query visits is calibrated: for some queries the
true neighbours are found by brute force, and visits widen until the leaves hold
enough of them. Small neighbouring leaves share a shelf, which is searched in one task
and gives back only its best rows for each query.

Largest inner product becomes smallest distance by one more coordinate, which
fills every vector up to the length of the longest one.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_risk.session import checkpoint_root, ensure_importable

MOST_SAMPLED = 20_000
BRANCHES = 8
LEAF_ROWS = 400
MOST_LEAVES = 1024
CALIBRATION_QUERIES = 100
TARGET_RECALL = 0.97
#: Vectors on a shelf, and queries compared with them in one task.
SHELF_ROWS = 8192
SHELF_QUERIES = 2048
ROUNDS = 10
#: Queries whose visits a task lists at once, each with a copy of its vector for every leaf.
QUERIES_AT_ONCE = 32
#: Queries that one task leads through the tree.
QUERIES_A_TASK = 512


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)
    #: The children's centres, one row each.
    centres: np.ndarray | None = None


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def grow(points: np.ndarray, leaf_points: int, rng: np.random.Generator,
         leaves: list[Node]) -> Node:
    """Split points by k-means until at most ``leaf_points`` are left, or equal ones."""
    node = Node(points.mean(axis=0))
    if len(points) > leaf_points:
        centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
        for _ in range(ROUNDS):
            own = nearest_centre(points, centres)
            centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else c
                                for i, c in enumerate(centres)])
        own = nearest_centre(points, centres)
        parts = [points[own == i] for i in range(len(centres)) if (own == i).any()]
        if len(parts) > 1:
            node.children = [grow(p, leaf_points, rng, leaves) for p in parts]
            node.centres = np.array([c.centre for c in node.children])
            return node
    node.leaf = len(leaves)
    leaves.append(node)
    return node


def filed(node: Node, points: np.ndarray) -> np.ndarray:
    """The leaf that each point descends to."""
    if node.leaf >= 0:
        return np.full(len(points), node.leaf)
    own = nearest_centre(points, node.centres)
    out = np.zeros(len(points), np.int64)
    for i, child in enumerate(node.children):
        if (at := own == i).any():
            out[at] = filed(child, points[at])
    return out


def visits(root: Node, point: np.ndarray) -> Iterator[int]:
    """Leaves in best-bin-first order."""
    queue, met = [(0.0, 0, root)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.leaf >= 0:
            yield node.leaf
            continue
        gaps = ((node.centres - point) ** 2).sum(axis=1).tolist()
        for gap, child in zip(gaps, node.children):
            met += 1
            heapq.heappush(queue, (gap, met, child))


def shelved(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shelf of each leaf and how many it fills, for leaves of so many rows.

    Leaves share a shelf while they fit; one that is larger gets shelves of its own.
    """
    first, count = np.zeros(len(held), np.int64), np.maximum(1, -(-held // SHELF_ROWS))
    shelf = used = 0
    for leaf, rows in enumerate(held):
        if used and used + rows > SHELF_ROWS:
            shelf, used = shelf + 1, 0
        first[leaf], used = shelf, used + rows
        if count[leaf] > 1:
            shelf, used = shelf + count[leaf], 0
    return first, count


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad)
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def top(scores: np.ndarray, ids: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query but itself, ties by smaller id.

    ``scores`` has a line for each query; rows that it does not see score minus infinity.
    """
    scores[ids[:, None] == row_ids[None, :]] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else \
        np.full(len(ids), -np.inf)
    query, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    found = pd.DataFrame({"query_id": ids[query], "vec_id": row_ids[at],
                          "score": scores[query, at]})
    return (found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            .groupby("query_id").head(k))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20,
            target_recall: float = TARGET_RECALL, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but itself.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are null, empty, zero, or hold a null or non-finite component take no part, nor
    do those of another length than most or without a ``vec_id``, which no result could name.
    Rows that repeat a ``vec_id`` count once, with
    the largest of their vectors. A query with fewer than ``k`` candidates gets all.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double precision on
    the original vectors. The tree is fitted on at most ``MOST_SAMPLED`` vectors and
    holds all of them.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ensure_importable(spark)

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.filter(usable("embedding") & F.col("vec_id").isNotNull())
                .groupBy("vec_id").agg(F.max(F.col("embedding").cast("array<double>"))
                                       .alias("embedding")))

    rows = clean(vectors).checkpoint()
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    shape = (rows.groupBy(F.size("embedding").alias("width"))
             .agg(F.count("*").alias("n"), F.max(squared).alias("longest"))
             .orderBy(F.desc("n"), "width").first())
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == shape["width"])
    asked = clean(queries).filter(F.size("embedding") == shape["width"]).checkpoint()

    def filled(batch: pd.Series) -> np.ndarray:
        points = np.stack(batch.to_numpy())
        rest = np.sqrt(np.maximum(shape["longest"] - (points ** 2).sum(axis=1), 0))
        return np.column_stack([points, rest])

    drawn = F.xxhash64("vec_id", F.lit(seed))
    share = min(1.0, MOST_SAMPLED / shape["n"])
    sample = (rows.filter(F.pmod(drawn, F.lit(1_000_000)) < share * 1_000_000)
              .select("vec_id", "embedding").limit(2 * MOST_SAMPLED)
              .toPandas().sort_values("vec_id"))
    leaves: list[Node] = []
    wanted = min(MOST_LEAVES, max(1, shape["n"] // LEAF_ROWS))
    points = filled(sample["embedding"]) if len(sample) else np.zeros((1, shape["width"] + 1))
    root = grow(points, max(1, len(points) // wanted), np.random.default_rng(seed), leaves)
    tree = spark.sparkContext.broadcast(root)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=filed(tree.value, filled(batch["embedding"])))

    index = rows.mapInPandas(file, "vec_id long, embedding array<double>, leaf int").checkpoint()
    held = np.zeros(len(leaves), np.int64)
    for r in index.groupBy("leaf").count().collect():
        held[r["leaf"]] = r["count"]

    some = (asked.orderBy(F.xxhash64("vec_id", F.lit(seed + 1))).limit(CALIBRATION_QUERIES)
            .toPandas())
    needed = _calibrated(index, some, filled, root, len(leaves), k, target_recall)
    first, count = shelved(held)
    n_asked = asked.count()
    # Any shelf may be visited by every query, so queries come in blocks as well.
    query_blocks = max(1, -(-n_asked // SHELF_QUERIES))

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                own_queries = batch.iloc[start:start + QUERIES_AT_ONCE]
                at, shelves, leaves = [], [], []
                for i, point in enumerate(filled(own_queries["embedding"])):
                    seen = opened = 0
                    wanted = defaultdict(list)
                    for leaf in visits(tree.value, point):
                        if opened >= needed and seen > k:
                            break
                        opened, seen = opened + 1, seen + held[leaf]
                        for shelf in range(first[leaf], first[leaf] + count[leaf]):
                            wanted[shelf].append(leaf)
                    at += [i] * len(wanted)
                    shelves += wanted.keys()
                    leaves += wanted.values()
                found = own_queries.iloc[at]
                yield pd.DataFrame({"query_id": found["vec_id"], "asked": found["embedding"],
                                    "shelf": shelves, "leaves": leaves})

    def compare(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("leaf")
        rows, row_ids = np.stack(own["embedding"].to_numpy()), own["vec_id"].to_numpy()
        held_here, starts = np.unique(own["leaf"].to_numpy(), return_index=True)
        ends = [*starts[1:], len(own)]
        found = []
        for part in range(0, len(asked), 256):
            some = asked.iloc[part:part + 256]
            queries = np.stack(some["asked"].to_numpy())
            opened = np.array([np.isin(held_here, leaves) for leaves in some["leaves"]])
            scores = np.full((len(some), len(own)), -np.inf)
            for visited, start, end in zip(opened.T, starts, ends):
                scores[visited, start:end] = queries[visited] @ rows[start:end].T
            found.append(top(scores, some["query_id"].to_numpy(), row_ids, k))
        return pd.concat(found)

    def of_leaf(numbers: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(n)) for n in numbers]), F.col("leaf") + 1)

    part = F.pmod(F.xxhash64("vec_id"), of_leaf(count)).cast("int")
    shelves = (index.withColumn("shelf", of_leaf(first) + part)
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    sought = (asked.repartition(max(1, n_asked // QUERIES_A_TASK), "vec_id")
              .mapInPandas(seek, "query_id long, asked array<double>, shelf int, leaves array<int>")
              .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")))
    found = (sought.groupBy("shelf", "block").cogroup(shelves.groupBy("shelf", "block"))
             .applyInPandas(compare, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _calibrated(index: DataFrame, some: pd.DataFrame, filled, root: Node, n_leaves: int, k: int,
                target: float) -> int:
    """Leaves to visit so that they hold the target share of the true neighbours."""
    if not len(some):
        return 1
    asked, ids = np.stack(some["embedding"].to_numpy()), some["vec_id"].to_numpy()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = top(asked @ np.stack(batch["embedding"].to_numpy()).T, ids,
                            batch["vec_id"].to_numpy(), k)
                yield found.merge(batch[["vec_id", "leaf"]], on="vec_id")

    true = (index.mapInPandas(exact, "query_id long, vec_id long, score double, leaf int")
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
            .filter(F.col("rank") <= k).toPandas())
    order = {q: {leaf: n for n, leaf in enumerate(visits(root, p))}
             for q, p in zip(ids, filled(some["embedding"]))}
    at = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    if not len(at):
        return 1
    return min(n_leaves, int(at[min(len(at) - 1, int(np.ceil(target * len(at))) - 1)]) + 1)
