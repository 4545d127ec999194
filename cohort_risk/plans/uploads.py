"""Uploaded scoring files: typing, per-field review, alerts, modifiable risk
factors, numbering and quarantine of lines that cannot be scored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import rules
from cohort_risk.functions.ranking import running_totals
from cohort_risk.operators.encoding import one_hot_rows, vocabulary_table
from cohort_risk.operators.prepare import label_filter
from cohort_risk.sources.tables import read_table
from cohort_risk.sources.uploads import UPLOAD_KEYS, is_decimal, is_missing, parse_upload

LINE_KEYS = ("batch_id", "line_no")


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_uploads")


def parse_score_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Typed upload lines: the seven measures as numbers, missing tokens null."""
    parsed = parse_upload(_uploads(spark, folder))
    return parsed.select(*LINE_KEYS, *[F.col(c).cast("double").alias(c)
                                      for c in presets.UPLOAD_MEASURES])


def field_columns(df: DataFrame) -> list[str]:
    """Fields of an upload: the columns after the line keys, in table order."""
    return [c for c in df.columns if c not in UPLOAD_KEYS]


def record_fields_of(df: DataFrame) -> DataFrame:
    """One row per line and field: position, field name and stored text."""
    fields = field_columns(df)
    return df.select(*LINE_KEYS, F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("field"),
                 F.col(f"`{f}`").cast("string").alias("value"))
        for i, f in enumerate(fields)])).alias("r")).select(*LINE_KEYS, "r.*")


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded line as (field, value) pairs in column order."""
    return record_fields_of(_uploads(spark, folder))


def field_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Severity and reason of every uploaded field value."""
    f = record_fields_of(_uploads(spark, folder))
    v = F.col("value")
    number = F.when(~is_missing(v) & is_decimal(v), F.trim(v).cast("double"))
    alert = rules.field_alert(F.col("field"), v, number, is_missing(v))
    return f.select(*LINE_KEYS, "field", alert["severity"].alias("severity"),
                    alert["reason"].alias("reason"))


def modifiable_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Obesity, diabetes and hypertension flags of each uploaded line."""
    parsed = parse_upload(_uploads(spark, folder))
    return rules.modifiable_factors(parsed).select(
        *LINE_KEYS, "obesity", "diabetes", "hypertension", "n_factors", "none_found")


def numbered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each upload numbered from 1 in file order."""
    df = _uploads(spark, folder).select(*LINE_KEYS).withColumn("__one", F.lit(1))
    numbered = running_totals(df, ["batch_id"], ["line_no"], ["__one"], prefix="__n")
    return numbered.select(*LINE_KEYS, (F.col("__n__one") + 1).alias("record_no"),
                           (F.col("__n__one") == 0).alias("is_first"))


def line_reason(df: DataFrame, measures=presets.UPLOAD_MEASURES):
    """Why a single line cannot be scored, or null: no measures at all, a
    measure that is not a number, or a negative measure (first match wins)."""
    present = [c for c in measures if c in df.columns]
    missing = [is_missing(F.col(c)) for c in present]
    all_missing = reduce(lambda a, b: a & b, missing, F.lit(True))
    bad = reduce(lambda a, b: a | b, [~is_missing(F.col(c)) & ~is_decimal(F.col(c))
                                      for c in present], F.lit(False))
    negative = reduce(lambda a, b: a | b, [
        F.coalesce(~is_missing(F.col(c)) & is_decimal(F.col(c))
                   & (F.trim(F.col(c)).cast("double") < 0), F.lit(False)) for c in present],
        F.lit(False))
    return (F.when(all_missing, F.lit("no_measures"))
            .when(bad, F.lit("bad_number"))
            .when(negative, F.lit("negative_value")))


def quarantine_reasons(df: DataFrame, measures=presets.UPLOAD_MEASURES) -> DataFrame:
    """Quarantined lines with their reason, first match wins: repeated copy of
    an identical line, then the single-line reasons. Identical lines are
    counted with one aggregation (combined map-side), and all copies but one
    are emitted as repeats."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    repeats = grouped.where(F.col("__copies") > 1).select(
        *LINE_KEYS, F.explode(F.sequence(F.lit(2), F.col("__copies"))).alias("__k")
    ).select(*LINE_KEYS, F.lit("repeated_line").alias("reason"))
    single = grouped.select(*LINE_KEYS, line_reason(grouped, measures).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return repeats.unionByName(single)


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded lines that cannot be scored, with the reason."""
    return quarantine_reasons(_uploads(spark, folder))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded lines encoded with the vocabulary fitted on the registry."""
    records = label_filter(read_table(spark, folder, "case_records"))
    vocabulary = vocabulary_table(records, presets.CATEGORY_COLUMNS)
    return one_hot_rows(_uploads(spark, folder), LINE_KEYS, presets.CATEGORY_COLUMNS, vocabulary)

