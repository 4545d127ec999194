"""Row and column selection for the training matrix: valid labels, leaky,
administrative and excluded columns, column roles, sentinel filling and
alignment to a model's feature list. Column decisions work on the schema only;
row operators are filters and projections that Catalyst pushes into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk import presets


def label_filter(df: DataFrame, label: str = presets.LABEL,
                 valid: Sequence[int] = presets.VALID_LABELS) -> DataFrame:
    """Rows whose label is one of the valid codes; null and other codes go."""
    return df.where(F.col(label).isin(*valid))


def leakage_columns(columns: Sequence[str], label: str = presets.LABEL,
                    keywords: Sequence[str] = presets.LEAKAGE_KEYWORDS,
                    keep: Sequence[str] = ()) -> list[tuple[str, str]]:
    """(column, first matching keyword) for each column whose lower-cased name
    contains a keyword; the label and ``keep`` columns are spared."""
    out = []
    for c in columns:
        if c == label or c in keep:
            continue
        hit = next((k for k in keywords if k in c.lower()), None)
        if hit is not None:
            out.append((c, hit))
    return out


def kept_columns(columns: Sequence[str], label: str = presets.LABEL,
                 keywords: Sequence[str] = presets.LEAKAGE_KEYWORDS,
                 drop: Sequence[str] = presets.ADMIN_COLUMNS + presets.EXCLUDED_COLUMNS,
                 keep: Sequence[str] = ()) -> list[str]:
    """Columns surviving the leak, administrative and manual exclusions, in
    table order. Names are matched exactly (Spark's ``drop`` ignores case)."""
    leaky = {c for c, _ in leakage_columns(columns, label, keywords, keep)}
    dropped = set(drop)
    return [c for c in columns if c not in leaky and c not in dropped]


def leakage_drop(df: DataFrame, label: str = presets.LABEL,
                 keywords: Sequence[str] = presets.LEAKAGE_KEYWORDS) -> DataFrame:
    """``df`` without its leaky columns."""
    leaky = {c for c, _ in leakage_columns(df.columns, label, keywords)}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in leaky])


def column_drop(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the named columns; absent names are ignored."""
    gone = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def column_role(name: str, dtype: T.DataType, label: str = presets.LABEL,
                id_col: str = presets.ID_COLUMN,
                audit: Sequence[str] = presets.AUDIT_COLUMNS) -> str:
    if name == id_col:
        return "id"
    if name in audit:
        return "audit"
    if name == label:
        return "label"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.BooleanType):
        return "numeric"
    return "categorical"


def column_roles(df: DataFrame, columns: Sequence[str] | None = None,
                 label: str = presets.LABEL, id_col: str = presets.ID_COLUMN,
                 audit: Sequence[str] = presets.AUDIT_COLUMNS) -> list[tuple[str, str]]:
    """(column, role) with role id, audit, label, numeric or categorical.
    Dates, timestamps and text are categorical."""
    columns = df.columns if columns is None else columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return [(c, column_role(c, types[c], label, id_col, audit)) for c in columns]


def filled(x: Column, sentinel: float = presets.SENTINEL) -> Column:
    """A measure as DOUBLE with null and NaN replaced by the sentinel."""
    d = x.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(sentinel)).otherwise(d)


def sentinel_fill(df: DataFrame, columns: Sequence[str],
                  sentinel: float = presets.SENTINEL) -> DataFrame:
    """Replace null and NaN with the sentinel in the given numeric columns; a
    real sentinel value or other negative value is kept."""
    todo = set(columns)
    return df.select(*[filled(F.col(f"`{c}`"), sentinel).alias(c) if c in todo
                       else F.col(f"`{c}`") for c in df.columns])


def align_features(df: DataFrame, expected: Sequence[str], fill: float = 0.0,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Project onto ``expected`` in order: present columns as DOUBLE, absent
    ones as ``fill``; other columns are dropped except ``keep``."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in keep],
                     *[(F.col(f"`{c}`").cast("double") if c in have else F.lit(float(fill)))
                       .alias(c) for c in expected])
