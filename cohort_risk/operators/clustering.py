"""Cluster-distance features: mean imputation, standardization, k-means and the
projection that appends ``cluster_group`` and ``dist_cluster_i``.

Fitting runs aggregations on the executors; the fitted stage (one mean, scale and
centre coordinate per variable) is model-sized and lives on the driver. Applying it is a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.session import ensure_importable


def is_gap(x: Column, sentinel: float = presets.SENTINEL) -> Column:
    """Null, NaN or exactly the sentinel."""
    return x.isNull() | F.isnan(x) | (x == F.lit(sentinel))


def select_present(columns: Sequence[str],
                   candidates: Sequence[str] = presets.CLUSTER_VARIABLES) -> list[str]:
    """Candidates that exist among ``columns`` (exact names), in candidate order."""
    have = set(columns)
    return [c for c in candidates if c in have]


def mean_impute_fit(df: DataFrame, variables: Sequence[str],
                    sentinel: float = presets.SENTINEL) -> DataFrame:
    """Per variable: mean over values that are neither null, NaN nor the
    sentinel, and ``n_used``, the number of such values. One aggregate pass."""
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        keep = F.when(~is_gap(x, sentinel), x)
        aggs += [F.avg(keep).alias(f"m_{v}"), F.count(keep).alias(f"n_{v}")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"m_{v}").alias("mean"),
                 F.col(f"n_{v}").alias("n_used")) for v in variables])).alias("r")).select("r.*")


def impute(x: Column, mean: float | None, sentinel: float = presets.SENTINEL) -> Column:
    return F.when(is_gap(x, sentinel), F.lit(mean)).otherwise(x)


def standardize_fit(df: DataFrame, means: dict[str, float],
                    sentinel: float = presets.SENTINEL) -> DataFrame:
    """Per imputed variable: mean and population standard deviation (0 as 1)."""
    aggs = []
    for v, m in means.items():
        x = impute(F.col(v).cast("double"), m, sentinel)
        aggs += [F.avg(x).alias(f"m_{v}"), F.stddev_pop(x).alias(f"s_{v}")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"m_{v}").alias("mean"),
                 F.when(F.col(f"s_{v}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{v}"))
                 .alias("std")) for v in means])).alias("r")).select("r.*")


@dataclass
class ClusterStage:
    """Fitted cluster features: per variable an imputation mean, a scale mean
    and std, and the k centre coordinates in standardized units."""

    variables: list[str]
    impute_means: list[float]
    scale_means: list[float]
    scale_stds: list[float]
    centers: list[list[float]]          # k lists of len(variables)
    sentinel: float = presets.SENTINEL

    @classmethod
    def from_table(cls, table: DataFrame) -> "ClusterStage":
        """From a stage table with one row per variable: variable, position,
        impute_mean, scale_mean, scale_std, center_0 .. center_{k-1}."""
        rows = sorted(table.collect(), key=lambda r: r["position"])
        k = len([c for c in table.columns if c.startswith("center_")])
        return cls(variables=[r["variable"] for r in rows],
                   impute_means=[r["impute_mean"] for r in rows],
                   scale_means=[r["scale_mean"] for r in rows],
                   scale_stds=[r["scale_std"] for r in rows],
                   centers=[[r[f"center_{i}"] for r in rows] for i in range(k)])

    def to_rows(self) -> list[tuple]:
        return [(v, i, self.impute_means[i], self.scale_means[i], self.scale_stds[i],
                 *[c[i] for c in self.centers]) for i, v in enumerate(self.variables)]

    def table_schema(self) -> str:
        centres = ", ".join(f"center_{i} DOUBLE" for i in range(len(self.centers)))
        return ("variable STRING, position INT, impute_mean DOUBLE, scale_mean DOUBLE, "
                f"scale_std DOUBLE, {centres}")

    @property
    def k(self) -> int:
        return len(self.centers)

    def standardized(self, source: dict[str, Column]) -> list[Column]:
        """z per variable; a variable absent from ``source`` counts as missing."""
        out = []
        for v, m, mu, sd in zip(self.variables, self.impute_means, self.scale_means,
                                self.scale_stds):
            x = source.get(v, F.lit(None).cast("double"))
            out.append((impute(x.cast("double"), m, self.sentinel) - F.lit(mu)) / F.lit(sd))
        return out

    def distances(self, source: dict[str, Column]) -> list[Column]:
        """Euclidean (not squared) distance to each centre."""
        z = self.standardized(source)
        return [F.sqrt(sum(((zi - F.lit(ci)) * (zi - F.lit(ci)) for zi, ci in zip(z, c)),
                           F.lit(0.0))) for c in self.centers]

    def feature_columns(self, source: dict[str, Column]) -> dict[str, Column]:
        """``cluster_group`` (nearest centre, lowest index on ties) and
        ``dist_cluster_i`` as columns."""
        d = self.distances(source)
        group = F.lit(0)
        best = d[0]
        for i in range(1, len(d)):
            group = F.when(d[i] < best, F.lit(i)).otherwise(group)
            best = F.least(best, d[i])
        cols = {"cluster_group": group.cast("int")}
        for i, di in enumerate(d):
            cols[f"dist_cluster_{i}"] = di
        return cols

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the k + 1 cluster columns; the original columns are kept as is."""
        feats = self.feature_columns({c: F.col(c) for c in df.columns})
        return df.select("*", *[c.alias(n) for n, c in feats.items()])


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"points": [batch.to_numpy(np.float64).tobytes()]})


def _unpacked(blocks: Iterator[bytes], dims: int) -> Iterator[np.ndarray]:
    return (np.frombuffer(block).reshape(-1, dims) for block in blocks if block)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """centres x points x restarts."""
    far = [(x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1) for c in centres.swapaxes(0, 1)]
    return np.maximum(far, 0)


def _drawn(points: RDD, centres: np.ndarray, seed: int) -> np.ndarray:
    """One more starting centre per restart: a point drawn with a weight of its squared
    distance to the nearest centre so far, as k-means++ does."""
    runs, found, dims = centres.shape

    def draw(blocks: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        random = np.random.default_rng([seed, found, TaskContext.get().partitionId()])
        least, drawn = np.full(runs, np.inf), np.zeros((runs, dims))
        for x in _unpacked(blocks, dims):
            weights = _squared_distances(x, centres).min(axis=0) if found else np.ones((len(x), runs))
            # The smallest of exponential waits is a draw by weight, also across tasks.
            waits = random.exponential(size=weights.shape) / np.maximum(weights, 1e-300)
            sooner = waits.min(axis=0) < least
            drawn[sooner] = x[waits.argmin(axis=0)][sooner]
            least = np.minimum(least, waits.min(axis=0))
        yield least, drawn

    least, drawn = map(np.array, zip(*points.mapPartitions(draw).collect()))
    return drawn[least.argmin(axis=0), range(runs)].reshape(runs, 1, dims)


#: Points whose distances to all centres are worked out at once, few enough for a core's cache.
POINTS_AT_ONCE = 2000


def sums_by_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each restart and centre, the sum of the points nearest to it; their number comes last.

    Whether a centre is nearer than the first depends on the side of a plane that a point is on,
    so one product gives the comparisons of all restarts. Ties go to the first centre.
    """
    runs, k, dims = centres.shape
    planes = np.concatenate([-2 * centres, (centres * centres).sum(axis=2, keepdims=True)], axis=2)
    planes = (planes[:, 1:] - planes[:, :1]).swapaxes(0, 1).reshape(-1, dims + 1)
    sums = np.zeros((runs, k, dims + 1))
    for start in range(0, len(x), POINTS_AT_ONCE):
        part = x[start:start + POINTS_AT_ONCE]
        counted = np.column_stack([part, np.ones(len(part))])
        least, held = 0.0, []
        for excess in (planes @ counted.T).reshape(k - 1, runs, len(part)):
            nearer = excess < least
            held = [own & ~nearer for own in held] + [nearer]
            least = np.minimum(excess, least)
        for i, own in enumerate(held, 1):
            sums[:, i] += own.astype(np.float64) @ counted
        sums[:, 0] += counted.sum(axis=0)
    sums[:, 0] -= sums[:, 1:].sum(axis=1)
    return sums


def _nearest_sums(points: RDD, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums_by_centre`` of all points, and for each restart the total squared distance."""
    runs, k, dims = centres.shape

    def add_up(blocks: Iterator[bytes]) -> Iterator[tuple[np.ndarray, float]]:
        sums, squares = np.zeros((runs, k, dims + 1)), 0.0
        for x in _unpacked(blocks, dims):
            sums += sums_by_centre(x, centres)
            squares += np.vdot(x, x)
        yield sums, squares

    parts, squares = zip(*points.mapPartitions(add_up).collect())
    sums = np.sum(parts, axis=0)
    apart = (centres * (centres * sums[:, :, -1:] - 2 * sums[:, :, :-1])).sum(axis=(1, 2))
    return sums, sum(squares) + apart


def kmeans_fit(df: DataFrame, variables: Sequence[str], impute_means: dict[str, float],
               scale: dict[str, tuple[float, float]], k: int = presets.N_CLUSTERS,
               restarts: int = presets.KMEANS_RESTARTS, seed: int = presets.KMEANS_SEED,
               max_iter: int = presets.KMEANS_MAX_ITER,
               tol: float = 1e-9) -> tuple[list[list[float]], float]:
    """Fit k centres on the standardized variables, keeping the restart with the lowest total
    squared distance. Centres are renumbered by their first coordinate.

    All restarts share each pass over the rows; those whose centres no longer move drop out.
    Only sums per centre leave a task. Returns (centres, cost).
    """
    points = df.select(*[((impute(F.col(v).cast("double"), impute_means[v]) - F.lit(scale[v][0]))
                          / F.lit(scale[v][1])).alias(f"__z{i}") for i, v in enumerate(variables)])
    ensure_importable(df.sparkSession)
    # Passes are many and short: the points are kept in blocks of bytes, which reach the Python
    # workers as they are, and more tasks than cores would mostly add their start-up.
    points = (points.coalesce(df.sparkSession.sparkContext.defaultParallelism)
              .mapInPandas(_packed, "points binary").rdd.map(itemgetter(0))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        centres = np.empty((restarts, 0, len(variables)))
        for _ in range(k):
            centres = np.concatenate([centres, _drawn(points, centres, seed)], axis=1)
        costs, moving = np.full(restarts, np.inf), np.arange(restarts)
        for _ in range(max_iter):
            sums, costs[moving] = _nearest_sums(points, centres[moving])
            held = sums[:, :, -1:]
            means = np.where(held > 0, sums[:, :, :-1] / np.maximum(held, 1), centres[moving])
            steps = np.linalg.norm(means - centres[moving], axis=2).max(axis=1)
            centres[moving] = means
            moving = moving[steps > tol]
            if not len(moving):
                break
    finally:
        points.unpersist()
    best = int(costs.argmin())
    return sorted(centres[best].tolist()), float(costs[best])


def fit_cluster_stage(df: DataFrame, variables: Sequence[str] | None = None,
                      k: int = presets.N_CLUSTERS, restarts: int = presets.KMEANS_RESTARTS,
                      seed: int = presets.KMEANS_SEED,
                      sentinel: float = presets.SENTINEL) -> ClusterStage | None:
    """Fit imputation, scaling and centres on ``df`` (training rows only).

    A variable with no usable value is left out; with none left, there is no
    stage and clustering is skipped.
    """
    variables = select_present(df.columns, variables or presets.CLUSTER_VARIABLES)
    if not variables:
        return None
    df = df.select(*variables).persist()
    try:
        means = {r["variable"]: r["mean"] for r in mean_impute_fit(df, variables, sentinel).collect()}
        variables = [v for v in variables if means.get(v) is not None]
        if not variables:
            return None
        means = {v: means[v] for v in variables}
        scale = {r["variable"]: (r["mean"], r["std"]) for r in
                 standardize_fit(df, means, sentinel).collect()}
        centres, _ = kmeans_fit(df, variables, means, scale, k=k, restarts=restarts, seed=seed)
    finally:
        df.unpersist()
    return ClusterStage(variables=list(variables),
                        impute_means=[means[v] for v in variables],
                        scale_means=[scale[v][0] for v in variables],
                        scale_stds=[scale[v][1] for v in variables],
                        centers=centres, sentinel=sentinel)
