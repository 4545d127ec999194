"""Running totals and ranks within groups that stay balanced under skew.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task. Binary labels give two groups, and one training run or hospital may hold a
large share of all rows, so these helpers split every group across tasks:

* ``running_totals`` range-partitions the rows on (group, order), checkpoints
  them so partition numbers stay fixed if a stage is recomputed, sums each
  (partition, group) slice, turns the slice sums into offsets (a window over at
  most one row per partition and group), and adds a local running sum.
* ``hash_ranks`` handles orders given by a uniform hash: rows fall into hash
  buckets of bounded size, bucket counts become offsets, and ``row_number`` runs
  within each bucket. No checkpoint is needed because buckets are a pure
  function of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_risk.functions.joins import join_keys
from cohort_risk.session import checkpoint_root

_PID = "__slice"


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str], prefix: str = "before_") -> DataFrame:
    """Add ``{prefix}{c}``: the sum of ``c`` over earlier rows of the same group.

    Rows are ordered by ``order_cols``, which must be unique within a group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, *group_cols, *order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    slice_sums = sliced.groupBy(_PID, *group_cols).agg(
        *[F.sum(c).alias(f"__s_{c}") for c in value_cols])
    w_slices = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_sums.select(
        _PID, *group_cols,
        *[F.coalesce(F.sum(f"__s_{c}").over(w_slices), F.lit(0)).alias(f"__o_{c}")
          for c in value_cols])
    w_local = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = sliced.select(
        "*", *[F.coalesce(F.sum(c).over(w_local), F.lit(0)).alias(f"__l_{c}")
               for c in value_cols])
    joined = join_keys(local, offsets, [_PID, *group_cols])
    return joined.select(
        *df.columns,
        *[(F.col(f"__o_{c}") + F.col(f"__l_{c}")).alias(f"{prefix}{c}") for c in value_cols])


def seeded_hash(seed: int | str, *cols: str | Column) -> Column:
    """A 64-bit order key from ``xxhash64`` of the seed and the given columns."""
    return F.xxhash64(F.lit(str(seed)), *cols)


def hash_ranks(df: DataFrame, group_cols: Sequence[str], hash_col: str,
               tiebreak_cols: Sequence[str] = (), rank_col: str = "rank",
               rows_per_bucket: int = 500_000) -> DataFrame:
    """Add ``rank_col``: the 0-based position of the row in its group by ``hash_col``.

    ``hash_col`` must be a uniformly distributed LONG (a 64-bit hash of a unique
    key); ``tiebreak_cols`` order the rare rows whose hashes collide. The top bits
    of the hash pick a bucket.
    """
    group_cols = list(group_cols)
    n_rows = df.count()
    bits = 0
    while (n_rows >> bits) > rows_per_bucket and bits < 20:
        bits += 1
    # Arithmetic shift keeps bucket order equal to the signed order of the hash.
    bucket = F.shiftright(F.col(hash_col), 64 - bits) if bits else F.lit(0).cast("long")
    keyed = df.withColumn("__bucket", bucket)
    counts = keyed.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_b = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "__bucket",
                            F.coalesce(F.sum("__n").over(w_b), F.lit(0)).alias("__off"))
    w_r = Window.partitionBy(*group_cols, "__bucket").orderBy(hash_col, *tiebreak_cols)
    ranked = keyed.withColumn("__local", F.row_number().over(w_r) - 1)
    return (join_keys(ranked, offsets, [*group_cols, "__bucket"])
            .withColumn(rank_col, F.col("__off") + F.col("__local"))
            .drop("__bucket", "__off", "__local"))
