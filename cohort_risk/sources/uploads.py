"""Uploaded scoring files: every cell arrives as text.

Parsing follows the upload rules: a cell that is null, empty, or (ignoring case,
after trimming blanks) one of the missing tokens is missing; measures, and columns
whose every non-missing cell in the whole table reads as a decimal number, become
DOUBLE; other columns stay text, unchanged. A measure cell that is no number becomes
null and leaves the other lines as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_risk import presets

UPLOAD_KEYS = ("batch_id", "line_no", "uploaded_at")


def is_missing(cell: Column) -> Column:
    """True for null, blank or a missing token (trimmed, case-insensitive)."""
    t = F.lower(F.trim(cell))
    return cell.isNull() | (t == "") | t.isin(*presets.MISSING_TOKENS)


def is_decimal(cell: Column) -> Column:
    """True when the cell, trimmed, reads as a decimal number."""
    return F.coalesce(F.trim(cell).rlike(presets.DECIMAL_PATTERN), F.lit(False))


def to_number(cell: Column) -> Column:
    """The cell as a double: null when missing or not a decimal number."""
    return F.when(~is_missing(cell) & is_decimal(cell), F.trim(cell).cast("double"))


def numeric_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """The candidate text columns whose every non-missing cell is a decimal.

    One aggregate pass over the whole table, a single row back to the driver.
    """
    if not candidates:
        return []
    row = df.agg(*[
        F.sum(F.when(~is_missing(F.col(c)) & ~is_decimal(F.col(c)), 1).otherwise(0)).alias(c)
        for c in candidates]).first()
    return [c for c in candidates if (row[c] or 0) == 0]


def text_columns(df: DataFrame, keys: Sequence[str] = UPLOAD_KEYS) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in keys and f.dataType.simpleString() == "string"]


def parse_upload(df: DataFrame, keys: Sequence[str] = UPLOAD_KEYS,
                 numeric: Sequence[str] | None = None) -> DataFrame:
    """Type the text cells of an upload.

    ``numeric`` fixes which columns are numbers (for streams, where inference
    cannot see the whole table); by default the measures are, and the other columns
    are looked at over the whole table.
    Numeric columns become DOUBLE (missing or non-decimal cells null); other
    columns are kept as they are.
    """
    cols = text_columns(df, keys)
    if numeric is None:
        measures = [c for c in cols if c in presets.UPLOAD_MEASURES]
        numeric = measures + numeric_columns(df, [c for c in cols if c not in measures])
    return df.select(*[
        to_number(F.col(c)).alias(c) if c in numeric else F.col(c)
        for c in df.columns])
