"""Which registry columns separate the outcomes suspiciously well on their own.

Columns that are only known after a recurrence are dropped by their names; this report
finds those that the names do not give away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk import presets
from cohort_risk.functions.ranking import running_totals
from cohort_risk.operators.prepare import kept_columns, label_filter
from cohort_risk.sources.tables import read_table

#: Text values that fewer than one in so many rows hold count as one value.
RARE_ONE_IN = 100

#: Texts of more bytes are compared by their digest.
LONG_TEXT = 32

FRACTIONS = (T.DoubleType, T.FloatType, T.DecimalType)


def short_texts(rows: DataFrame) -> DataFrame:
    """The rows with their texts as bytes, and a 128-bit digest in place of each long one.

    The report only asks which texts are equal, so long comments need not be shuffled.
    """
    def short(text: Column) -> Column:
        return F.when(F.octet_length(text) > LONG_TEXT, F.unhex(F.md5(text))).otherwise(text.cast("binary"))

    return rows.select(*[short(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f"`{f.name}`") for f in rows.schema.fields])


def _cell(name: str, kind: T.DataType) -> Column:
    """The value of a column as fraction, whole number or text; all null when missing."""
    value = F.col(f"`{name}`")
    fraction, whole, text = F.lit(None), F.lit(None), F.lit(None)
    if isinstance(kind, FRACTIONS):
        fraction = F.when(~F.isnan(value.cast("double")), value)
    elif isinstance(kind, T.DateType):
        whole = F.unix_date(value)
    elif isinstance(kind, T.TimestampType):
        whole = F.unix_micros(value)
    elif isinstance(kind, (T.IntegralType, T.BooleanType)):
        whole = value
    elif isinstance(kind, T.BinaryType):
        text = value
    else:
        text = value.cast("string")
    return F.struct(F.lit(name).alias("column_name"), fraction.cast("double").alias("fraction"),
                    whole.cast("long").alias("whole"), text.cast("binary").alias("text"))


def separation(rows: DataFrame, label: str) -> DataFrame:
    """Per column but the label: ``missing_gap`` and ``distance`` between the labels 1 and 0.

    ``missing_gap`` is the difference between the shares of missing values. ``distance``
    compares the others: for numbers and times the largest difference between the
    cumulative distributions, for texts half the sum of the differences between shares. Rows are
    first counted per column and value, so a frequent value is no burden to any task.
    """
    columns = [f for f in rows.schema.fields if f.name != label]
    positive = F.col(f"`{label}`").cast("long")
    counts = (rows.select(positive.alias("__y"), F.explode(F.array(
                  *[_cell(f.name, f.dataType) for f in columns])).alias("cell"))
              .groupBy("cell.column_name", "cell.fraction", "cell.whole", "cell.text")
              .agg(F.sum("__y").alias("n1"), F.sum(1 - F.col("__y")).alias("n0"))
              .checkpoint())
    held = F.expr("fraction IS NOT NULL OR whole IS NOT NULL OR text IS NOT NULL")
    sizes = counts.groupBy("column_name").agg(
        *[F.sum(n).alias(f"all_{n}") for n in ("n1", "n0")],
        *[F.sum(F.when(held, F.col(n)).otherwise(0)).alias(f"held_{n}") for n in ("n1", "n0")])
    # One row per column; a shuffle by column name would send each column to a single task.
    sizes = F.broadcast(sizes)
    gap = F.abs(F.col("n1") / F.col("held_n1") - F.col("n0") / F.col("held_n0"))
    both = "held_n1 > 0 AND held_n0 > 0"

    numbers = running_totals(counts.filter("fraction IS NOT NULL OR whole IS NOT NULL"), ["column_name"],
                             ["fraction", "whole"], ["n1", "n0"])
    steps = numbers.select("column_name", *[(F.col(f"before_{n}") + F.col(n)).alias(n)
                                            for n in ("n1", "n0")])
    of_numbers = (steps.join(sizes, "column_name").filter(both)
                  .groupBy("column_name").agg(F.max(gap).alias("distance")))
    rare = (F.col("n1") + F.col("n0")) * RARE_ONE_IN < F.col("all_n1") + F.col("all_n0")
    of_texts = (counts.filter("text IS NOT NULL").join(sizes, "column_name").filter(both)
                .groupBy("column_name", "held_n1", "held_n0", F.when(~rare, F.col("text")).alias("text"))
                .agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
                .groupBy("column_name").agg((F.sum(gap) / 2).alias("distance")))

    missing = [F.when((F.col("all_n1") > 0) & (F.col("all_n0") > 0),
                      1 - F.col(f"held_{n}") / F.col(f"all_{n}")) for n in ("n1", "n0")]
    return (sizes.join(F.broadcast(of_numbers.unionByName(of_texts)), "column_name", "left")
            .select("column_name", F.abs(missing[0] - missing[1]).alias("missing_gap"), "distance"))


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry column, how well it alone separates the outcomes, and whether training keeps it."""
    records = read_table(spark, folder, "case_records")
    kept = set(kept_columns(records.columns))
    names = spark.createDataFrame([(c, c in kept) for c in records.columns if c != presets.LABEL],
                                  "column_name STRING, kept BOOLEAN")
    found = separation(short_texts(label_filter(records)).distinct(), presets.LABEL)
    return names.join(found, "column_name", "left").select("column_name", "missing_gap", "distance", "kept")
