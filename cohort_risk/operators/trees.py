"""Boosted tree ensembles as Spark column expressions, and their attributions.

An ensemble is a list of binary trees whose split nodes send a row left when its
feature value is strictly below the threshold, and whose leaves hold additive
contributions to the log-odds. It comes from a node table (one row per node) or
from a fitted MLlib GBT model. The ensemble itself is model-sized state on the
driver; row data never leaves the executors:

* ``with_margin`` walks all trees over Arrow batches, vectorized over rows;
  Spark projects the features and partitions the rows. (Compiling hundreds of
  trees into one column expression exceeds the JVM's method size limit and
  falls back to interpreted evaluation, which is far slower.)
* ``shap_frame`` computes path-dependent Tree SHAP attributions (Lundberg et
  al., 2020) with a vectorized kernel over Arrow batches. A small tree's
  attributions are tabulated once, as they change only at its thresholds. For each leaf the
  distinct features on its path have an interval the row must fall in (``o``)
  and a product of cover fractions (``z``); a feature's attribution from that
  leaf is ``v (o_i - z_i) sum_S w(|S|) prod_S o prod_rest z`` over subsets S of
  the other path features, the exact Shapley value of the tree's
  path-dependent expectation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk.session import ensure_importable

# Largest ensemble the driver will hold, in nodes.
MAX_NODES = 2_000_000


@dataclass
class Node:
    node: int
    feature: str | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None
    value: float | None = None
    cover: float = 1.0

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeEnsemble:
    """Trees keyed by id; ``features`` in first-appearance order over (tree, node)."""

    trees: dict[int, dict[int, Node]]
    features: list[str] = field(default_factory=list)

    @classmethod
    def from_rows(cls, rows) -> "TreeEnsemble":
        trees: dict[int, dict[int, Node]] = {}
        ordered = sorted(rows, key=lambda r: (int(r["tree"]), int(r["node"])))
        features: list[str] = []
        seen = set()
        for r in ordered:
            feat = r["feature"]
            n = Node(node=int(r["node"]), feature=feat,
                     threshold=None if r["threshold"] is None else float(r["threshold"]),
                     left=None if r["left_node"] is None else int(r["left_node"]),
                     right=None if r["right_node"] is None else int(r["right_node"]),
                     value=None if r["value"] is None else float(r["value"]),
                     cover=float(r["cover"]) if r["cover"] is not None else 1.0)
            trees.setdefault(int(r["tree"]), {})[n.node] = n
            if feat is not None and feat not in seen:
                seen.add(feat)
                features.append(feat)
        ensemble = cls(trees=trees, features=features)
        ensemble.validate()
        return ensemble

    def validate(self) -> None:
        """Reject a node table that cannot be walked: every tree needs a root
        (node 0), every split a feature, a threshold and two existing children,
        and every leaf a value. Scoring such a table would silently invent
        splits or leaf values, so the first few broken nodes are reported."""
        broken = []
        for t in sorted(self.trees):
            tree = self.trees[t]
            if 0 not in tree:
                broken.append(f"tree {t}: no root node")
            for nid in sorted(tree):
                n = tree[nid]
                kind = "leaf" if n.is_leaf and n.threshold is None and n.left is None \
                    and n.right is None else "split"
                if kind == "leaf" and n.value is None:
                    broken.append(f"tree {t} node {nid}: leaf without value")
                elif kind == "split" and (n.feature is None or n.threshold is None
                                          or n.left not in tree or n.right not in tree):
                    broken.append(f"tree {t} node {nid}: incomplete split")
        if broken:
            raise ValueError(f"malformed tree nodes ({len(broken)}): " + "; ".join(broken[:5]))

    @classmethod
    def from_node_table(cls, nodes: DataFrame) -> "TreeEnsemble":
        """Load a node table with columns tree, node, feature, threshold,
        left_node, right_node, value, cover. The table is model-sized; its row
        count is checked before it is brought to the driver."""
        n = nodes.count()
        if n > MAX_NODES:
            raise ValueError(f"tree ensemble has {n} nodes, above the limit of {MAX_NODES}")
        cols = ["tree", "node", "feature", "threshold", "left_node", "right_node", "value", "cover"]
        return cls.from_rows([r.asDict() for r in nodes.select(*cols).collect()])

    def to_rows(self) -> list[tuple]:
        out = []
        for t in sorted(self.trees):
            for k in sorted(self.trees[t]):
                n = self.trees[t][k]
                out.append((t, n.node, n.feature, n.threshold, n.left, n.right,
                            n.value, n.cover))
        return out

    def head(self, n_trees: int) -> "TreeEnsemble":
        """The first ``n_trees`` trees, in tree order; the feature list is kept."""
        keep = sorted(self.trees)[:max(0, n_trees)]
        return TreeEnsemble(trees={t: self.trees[t] for t in keep}, features=list(self.features))

    def renamed(self, names: dict[str, str]) -> "TreeEnsemble":
        """The same trees with features renamed through ``names``."""
        trees = {t: {k: Node(n.node, names.get(n.feature, n.feature) if n.feature else None,
                             n.threshold, n.left, n.right, n.value, n.cover)
                     for k, n in tree.items()} for t, tree in self.trees.items()}
        return TreeEnsemble(trees=trees, features=[names.get(f, f) for f in self.features])

    NODE_SCHEMA = ("tree INT, node INT, feature STRING, threshold DOUBLE, left_node INT, "
                   "right_node INT, value DOUBLE, cover DOUBLE")

    # ------------------------------------------------------------------ scoring
    def node_arrays(self) -> dict[str, np.ndarray]:
        """All trees as flat node arrays (feature index, threshold, children,
        leaf value, leaf flag) with each tree's root position."""
        index = {f: i for i, f in enumerate(self.features)}
        feat, thr, left, right, value, leaf, roots = [], [], [], [], [], [], []
        depth = 0
        for t in sorted(self.trees):
            tree = self.trees[t]
            base = len(feat)
            pos = {nid: base + k for k, nid in enumerate(sorted(tree))}
            roots.append(pos[0])
            for nid in sorted(tree):
                n = tree[nid]
                feat.append(0 if n.is_leaf else index[n.feature])
                thr.append(0.0 if n.is_leaf else float(n.threshold))
                left.append(pos[nid] if n.is_leaf else pos[n.left])
                right.append(pos[nid] if n.is_leaf else pos[n.right])
                value.append(float(n.value or 0.0) if n.is_leaf else 0.0)
                leaf.append(n.is_leaf)
            depth = max(depth, _depth(tree, 0))
        return {"feat": np.array(feat, dtype=np.int64), "thr": np.array(thr),
                "left": np.array(left, dtype=np.int64), "right": np.array(right, dtype=np.int64),
                "value": np.array(value), "roots": np.array(roots, dtype=np.int64),
                "depth": depth}

    def with_margin(self, df: DataFrame, cols: dict[str, Column], out: str = "margin",
                    keep: list[str] | None = None) -> DataFrame:
        """Append the ensemble's margin (sum of leaf values) to ``df``.

        ``cols`` maps every model feature to a column; ``keep`` lists the
        columns carried through (all by default). Features are projected by
        Spark; the trees are walked over Arrow batches, all trees at once and
        vectorized over rows, one level per step. Only the node arrays, whose
        size the ensemble bounds, travel with the task.
        """
        arrays = self.node_arrays()
        feats = list(self.features)
        keep = list(df.columns if keep is None else keep)
        staged = df.select(*[F.col(f"`{c}`") for c in keep],
                           *[cols[f].cast("double").alias(f"__f{i}") for i, f in enumerate(feats)])
        xcols = [f"__f{i}" for i in range(len(feats))]
        fields = {f.name: f for f in staged.schema.fields}
        schema = T.StructType([fields[c] for c in keep] + [T.StructField(out, T.DoubleType())])

        def run(batches):
            for pdf in batches:
                x = (pdf[xcols].to_numpy(dtype=np.float64) if xcols
                     else np.zeros((len(pdf), 0)))
                res = pdf[keep].copy()
                res[out] = walk_margin(arrays, x)
                yield res

        ensure_importable(staged.sparkSession)
        return staged.mapInPandas(run, schema)

    # ---------------------------------------------------------- attributions
    def leaf_paths(self) -> list[tuple[float, list[tuple[int, float, float, float]]]]:
        """Per leaf: value and, per distinct path feature, (feature index,
        lower bound, upper bound, cover fraction). A row satisfies the feature's
        splits on the path exactly when lower <= x < upper."""
        index = {f: i for i, f in enumerate(self.features)}
        leaves = []
        for t in sorted(self.trees):
            tree = self.trees[t]
            stack = [(0, {})]
            while stack:
                node_id, conds = stack.pop()
                n = tree[node_id]
                if n.is_leaf:
                    leaves.append((float(n.value or 0.0),
                                   [(index[f], lo, hi, z) for f, (lo, hi, z) in conds.items()]))
                    continue
                lo, hi, z = conds.get(n.feature, (-math.inf, math.inf, 1.0))
                cover = n.cover if n.cover > 0 else 1.0
                left, right = tree[n.left], tree[n.right]
                stack.append((n.left, {**conds, n.feature: (lo, min(hi, n.threshold),
                                                            z * left.cover / cover)}))
                stack.append((n.right, {**conds, n.feature: (max(lo, n.threshold), hi,
                                                             z * right.cover / cover)}))
        return leaves

    def expected_value(self) -> float:
        """Cover-weighted mean leaf value summed over trees (the attribution base)."""
        return float(sum(v * math.prod(z for _, _, _, z in path)
                         for v, path in self.leaf_paths()))

    def shap_frame(self, df: DataFrame, id_cols: list[str], cols: dict[str, Column],
                   batch_rows: int = 2048, with_values: bool = True) -> DataFrame:
        """Attributions per row: ``id_cols``, ``values`` (unless left out) and ``attributions``
        (arrays in feature order) and ``base``."""
        kernel = _ShapKernel(self)
        feats = self.features
        wide = df.select(*id_cols, *[cols[f].cast("double").alias(f"__x{i}")
                                     for i, f in enumerate(feats)])
        schema = T.StructType(wide.schema.fields[:len(id_cols)])
        for name in ["values", "attributions"] if with_values else ["attributions"]:
            schema = schema.add(name, T.ArrayType(T.DoubleType()))

        def run(batches):
            for batch in batches:
                x = _matrix(batch, len(id_cols))
                phi = kernel.attributions(x, batch_rows)
                yield _with_lists(batch, schema.names, [x, phi] if with_values else [phi])

        ensure_importable(wide.sparkSession)
        return wide.mapInArrow(run, schema).withColumn("base", F.lit(kernel.base))


def _matrix(batch: pa.RecordBatch, first: int) -> np.ndarray:
    """The columns from ``first`` on as rows x columns; nulls become NaN."""
    x = np.empty((batch.num_rows, batch.num_columns - first))
    for i, column in enumerate(batch.columns[first:]):
        x[:, i] = column.to_numpy(zero_copy_only=False)
    return x


def _with_lists(batch: pa.RecordBatch, names: list[str], lists: list[np.ndarray]) -> pa.RecordBatch:
    """The leading columns of ``batch`` and, for each matrix, a column with its rows as lists."""
    made = [pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * np.int32(m.shape[1]),
                                     np.ascontiguousarray(m).ravel()) for m in lists]
    return pa.RecordBatch.from_arrays([*batch.columns[:len(names) - len(lists)], *made], names=names)


def scores_of(df: DataFrame, keep: list[str], cols: dict[str, Column], models: Sequence[TreeEnsemble],
              explained: TreeEnsemble | None = None, batch_rows: int = 2048) -> DataFrame:
    """The ``keep`` columns and ``scores``, the probabilities of all models, in one pass.

    With ``explained``, also the ``attributions`` of that ensemble. All share one list of
    features, which ``cols`` maps to columns. Rows are not shuffled.
    """
    features = models[0].features
    kernel = explained and _ShapKernel(explained)
    margins = _Margins(models)
    wide = df.select(*[F.col(f"`{c}`") for c in keep],
                     *[cols[f].cast("double").alias(f"__x{i}") for i, f in enumerate(features)])
    several = T.ArrayType(T.DoubleType())
    schema = T.StructType([*wide.schema.fields[:len(keep)], T.StructField("scores", several)])
    if kernel:
        schema = schema.add("attributions", several)

    def run(batches):
        for batch in batches:
            x = _matrix(batch, len(keep))
            lists = [1 / (1 + np.exp(-margins.of(x, batch_rows)))]
            if kernel:
                lists.append(kernel.attributions(x, batch_rows))
            yield _with_lists(batch, schema.names, lists)

    ensure_importable(df.sparkSession)
    return wide.mapInArrow(run, schema)


#: Cells of the largest table that is made for a tree; larger trees are explained leaf by leaf.
MAX_CELLS = 4096


class _Cells:
    """The cells between a small tree's thresholds.

    Rows on the same side of all thresholds reach the same leaf and have the same attributions,
    so these are worked out once for each cell and looked up for each row.
    """

    def __init__(self, thresholds: dict[int, list[float]], n_features: int):
        self.features = sorted(thresholds)
        self.splits, size, sides = [], 1, []
        for f in self.features:
            # A row's cell is the number of thresholds it has reached; missing values reach none
            # and all at once, and so take the last place.
            own = thresholds[f]
            self.splits.append((f, own, size))
            size *= len(own) + 2
            sides.append(np.array([-np.inf, *own, np.nan]))
        #: A row of features for each cell.
        self.grid = np.zeros((size, n_features))
        for (f, own, step), values in zip(self.splits, sides):
            self.grid[:, f] = values[np.arange(size) // step % len(values)]

    def of(self, x: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """The cell of each row; ``x`` is features x rows."""
        cell = np.zeros(x.shape[1], np.int32)
        for f, own, step in self.splits:
            for threshold in own:
                cell += (x[f] >= threshold) * np.int32(step)
            if missing[f]:
                cell += np.isnan(x[f]) * np.int32(step * (len(own) + 1))
        return cell


def _cells_of(tree: dict[int, Node], features: list[str]) -> _Cells | None:
    """The cells of a tree; None if they are more than ``MAX_CELLS``."""
    thresholds: dict[int, set[float]] = {}
    for node in tree.values():
        if not node.is_leaf:
            thresholds.setdefault(features.index(node.feature), set()).add(node.threshold)
    if math.prod(len(own) + 2 for own in thresholds.values()) > MAX_CELLS:
        return None
    return _Cells({f: sorted(own) for f, own in thresholds.items()}, len(features))


class _Margins:
    """Margins of several ensembles over the same features; trees that they share are walked once."""

    def __init__(self, models: Sequence[TreeEnsemble]):
        features, shared = models[0].features, {}
        for k, model in enumerate(models):
            for tree in model.trees.values():
                nodes = tuple((n.node, n.feature, n.threshold, n.left, n.right, n.value)
                              for _, n in sorted(tree.items()))
                shared.setdefault(nodes, (tree, np.zeros(len(models))))[1][k] += 1
        self.uses = np.array([uses for _, uses in shared.values()]).reshape(-1, len(models))
        self.trees = []
        for tree, _ in shared.values():
            arrays, cells = TreeEnsemble({0: tree}, features).node_arrays(), _cells_of(tree, features)
            self.trees.append((arrays, cells, cells and walk_margin(arrays, cells.grid)))

    def of(self, x: np.ndarray, batch_rows: int) -> np.ndarray:
        """rows x models"""
        margins = np.zeros((len(x), self.uses.shape[1]))
        for start in range(0, len(x), batch_rows):
            rows = x[start:start + batch_rows]
            part = np.ascontiguousarray(rows.T)
            missing = np.isnan(part).any(axis=1)
            leaves = np.empty((len(self.trees), len(rows)))
            for i, (arrays, cells, values) in enumerate(self.trees):
                leaves[i] = values.take(cells.of(part, missing)) if cells else walk_margin(arrays, rows)
            margins[start:start + batch_rows] = leaves.T @ self.uses
        return margins


class _TreeTable:
    """A small tree's attributions for every cell."""

    def __init__(self, leaves, cells: _Cells, n_features: int):
        self.cells = cells
        self.table = _LeafKernel(leaves, n_features).attributions(cells.grid)[:, cells.features].T.copy()

    def add_to(self, phi: np.ndarray, x: np.ndarray, missing: np.ndarray) -> None:
        """Add the attributions of rows; both arrays are features x rows."""
        cell = self.cells.of(x, missing)
        for f, values in zip(self.cells.features, self.table):
            phi[f] += values.take(cell)


class _ShapKernel:
    """Path-dependent Tree SHAP: small trees by table, the leaves of the others one by one."""

    def __init__(self, ensemble: TreeEnsemble):
        n_features = len(ensemble.features)
        self.base, self.tables, rest = 0.0, [], []
        for t, tree in sorted(ensemble.trees.items()):
            leaves = TreeEnsemble({t: tree}, ensemble.features).leaf_paths()
            self.base += sum(v * math.prod(z for _, _, _, z in path) for v, path in leaves)
            cells = _cells_of(tree, ensemble.features)
            if cells is None:
                rest += leaves
            elif cells.features:
                self.tables.append(_TreeTable(leaves, cells, n_features))
        self.rest = _LeafKernel(rest, n_features)

    def attributions(self, x: np.ndarray, batch_rows: int) -> np.ndarray:
        phi = self.rest.attributions(x, batch_rows)
        for start in range(0, len(x), batch_rows):
            part = np.ascontiguousarray(x[start:start + batch_rows].T)
            found, missing = np.zeros(part.shape), np.isnan(part).any(axis=1)
            for table in self.tables:
                table.add_to(found, part, missing)
            phi[start:start + batch_rows] += found.T
        return phi


class _LeafKernel:
    """Vectorized path-dependent Tree SHAP over leaves grouped by path length."""

    def __init__(self, leaves, n_features: int):
        self.n_features = n_features
        by_len: dict[int, list] = {}
        for v, path in leaves:
            if path:
                by_len.setdefault(len(path), []).append((v, path))
        self.groups = []
        for d, items in sorted(by_len.items()):
            v = np.array([it[0] for it in items])
            fidx = np.array([[p[0] for p in it[1]] for it in items], dtype=np.int64)
            lo = np.array([[p[1] for p in it[1]] for it in items])
            hi = np.array([[p[2] for p in it[1]] for it in items])
            z = np.array([[p[3] for p in it[1]] for it in items])
            weights = [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                       for s in range(d)]
            # One-hot maps from each path position to its feature, for a matmul scatter.
            onehots = []
            for i in range(d):
                m = np.zeros((len(items), n_features))
                m[np.arange(len(items)), fidx[:, i]] = 1.0
                onehots.append(m)
            self.groups.append((d, v, fidx, lo, hi, z, weights, onehots))

    def attributions(self, x: np.ndarray, batch_rows: int = 2048) -> np.ndarray:
        n = x.shape[0]
        phi = np.zeros((n, self.n_features))
        for start in range(0, n, batch_rows):
            xb = x[start:start + batch_rows]
            out = phi[start:start + batch_rows]
            for d, v, fidx, lo, hi, z, weights, onehots in self.groups:
                xv = xb[:, fidx]                           # rows x leaves x d
                o = ((xv >= lo) & (xv < hi)).astype(np.float64)
                for i in range(d):
                    others = [j for j in range(d) if j != i]
                    g = np.zeros(o.shape[:2])
                    for s in range(len(others) + 1):
                        for subset in combinations(others, s):
                            term = np.full(o.shape[:2], weights[s])
                            for j in others:
                                term = term * (o[:, :, j] if j in subset else z[:, j])
                            g += term
                    contrib = v * (o[:, :, i] - z[:, i]) * g       # rows x leaves
                    out += contrib @ onehots[i]
        return phi


def mllib_ensemble(model, feature_names: list[str], path: str) -> TreeEnsemble:
    """Convert a fitted MLlib ``GBTClassificationModel`` to an ensemble in
    log-odds units. The model is saved to ``path`` and its node data read back
    with Spark (the saved layout: treeID and nodeData with id, prediction,
    impurityStats, leftChild, rightChild, split). MLlib sends ``x <= t`` left,
    so thresholds move to the next double up; its probability is
    ``1 / (1 + exp(-2 margin))``, so leaf values are doubled and tree weights
    applied."""
    model.write().save(path)
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    data = spark.read.parquet(f"{path}/data")
    rows = data.select("treeID", "nodeData.*").collect()
    weights = list(model.treeWeights)
    out = []
    for r in rows:
        t = int(r["treeID"])
        leaf = r["leftChild"] < 0
        split = r["split"]
        thr = None if leaf else float(np.nextafter(split["leftCategoriesOrThreshold"][0], np.inf))
        out.append({
            "tree": t, "node": int(r["id"]),
            "feature": None if leaf else feature_names[int(split["featureIndex"])],
            "threshold": thr,
            "left_node": None if leaf else int(r["leftChild"]),
            "right_node": None if leaf else int(r["rightChild"]),
            "value": 2.0 * weights[t] * float(r["prediction"]) if leaf else None,
            "cover": float(r["impurityStats"][0]),
        })
    ens = TreeEnsemble.from_rows(out)
    # Keep every model feature in the input order, used or not.
    ens.features = list(feature_names)
    return ens


def ensemble_frame(spark, ensemble: TreeEnsemble) -> DataFrame:
    return spark.createDataFrame(ensemble.to_rows(), TreeEnsemble.NODE_SCHEMA)


def _depth(tree: dict[int, Node], node_id: int) -> int:
    n = tree[node_id]
    return 0 if n.is_leaf else 1 + max(_depth(tree, n.left), _depth(tree, n.right))


def walk_margin(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Sum over trees of the leaf each row reaches: left when x < threshold;
    a missing (NaN) value goes right."""
    n = x.shape[0]
    if n == 0 or len(arrays["roots"]) == 0:
        return np.zeros(n)
    idx = np.broadcast_to(arrays["roots"], (n, len(arrays["roots"]))).copy()
    rows = np.arange(n)[:, None]
    for _ in range(arrays["depth"]):
        xv = x[rows, arrays["feat"][idx]] if x.shape[1] else np.zeros(idx.shape)
        go_left = xv < arrays["thr"][idx]
        idx = np.where(go_left, arrays["left"][idx], arrays["right"][idx])
    return arrays["value"][idx].sum(axis=1)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

