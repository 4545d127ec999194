"""Resolve a model's feature names to columns of an input table.

A feature is, in this order of preference: a numeric input column (null and NaN
become the sentinel), a cluster feature of a fitted cluster stage, or a one-hot
dummy ``c_L`` of a text column ``c`` (1 when the cell equals ``L`` exactly).
Anything else is absent and takes ``absent_fill``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk import presets
from cohort_risk.operators.clustering import ClusterStage
from cohort_risk.operators.prepare import NUMERIC_TYPES, filled


def split_dummy(feature: str, text_cols: Sequence[str]) -> tuple[str, str] | None:
    """(column, level) when ``feature`` is ``column_level`` for a text column;
    the longest matching column name wins."""
    best = None
    for c in text_cols:
        if feature.startswith(c + "_") and (best is None or len(c) > len(best)):
            best = c
    return None if best is None else (best, feature[len(best) + 1:])


def feature_columns(df: DataFrame, features: Sequence[str],
                    cluster: ClusterStage | None = None,
                    absent_fill: float = presets.SENTINEL,
                    sentinel: float = presets.SENTINEL) -> dict[str, Column]:
    """Feature name -> DOUBLE column over ``df``."""
    numeric, text = set(), []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES) or isinstance(f.dataType, T.BooleanType):
            numeric.add(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
    source = {c: F.col(f"`{c}`") for c in df.columns}
    cluster_cols = cluster.feature_columns(source) if cluster is not None else {}
    out: dict[str, Column] = {}
    for name in features:
        if name in numeric:
            out[name] = filled(source[name], sentinel)
        elif name in cluster_cols:
            out[name] = cluster_cols[name].cast("double")
        else:
            dummy = split_dummy(name, text)
            if dummy is not None:
                c, level = dummy
                out[name] = F.coalesce((source[c] == F.lit(level)).cast("double"), F.lit(0.0))
            else:
                out[name] = F.lit(float(absent_fill))
    return out
