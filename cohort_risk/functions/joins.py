"""Joins on grouping keys that keep null keys as a group of their own, as
GROUP BY does."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
              how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality; the keys appear once, from
    the left side (coalesced with the right side for outer joins)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_keys needs at least one key")
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`")
                       for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[f"`{k}`"].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    outer = how in ("full", "outer", "full_outer", "right", "right_outer")
    rest_l = [c for c in left.columns if c not in keys]
    rest_r = [c for c in right.columns if c not in keys]
    key_cols = [(F.coalesce(left[f"`{k}`"], r[f"__r_{k}"]) if outer else left[f"`{k}`"]).alias(k)
                for k in keys]
    return joined.select(*key_cols, *[left[f"`{c}`"] for c in rest_l],
                         *[r[f"`{c}`"] for c in rest_r])
