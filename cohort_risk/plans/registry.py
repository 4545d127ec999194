"""Registry housekeeping and the clean cohort table.

The registry (``case_records``) receives one row per submission. Exact double
exports repeat a row (same ``record_id``); corrections resubmit a participant.
The participant key is the participant code trimmed and upper-cased, and the
cohort keeps each key's latest submission.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk import presets
from cohort_risk.functions.joins import join_keys
from cohort_risk.operators.prepare import label_filter as keep_valid_labels
from cohort_risk.session import work_path
from cohort_risk.sources.tables import read_table


def participant_key(code: Column) -> Column:
    return F.upper(F.trim(code))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_records")


def distinct_submissions(df: DataFrame) -> DataFrame:
    """One row per submission: copies of a row share its ``record_id``."""
    return df.dropDuplicates([presets.ID_COLUMN])


def latest_submissions(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per participant key, the submission with the latest ``registered_at``
    (ties to the larger ``record_id``), with the source ``columns`` (all by
    default; the key columns always) plus ``participant_key`` and
    ``n_submissions`` (distinct record ids).

    The winner is found by a narrow grouped ``max_by`` over (key, time, id)
    with partial aggregation, so a participant with many submissions is
    combined map-side and no key lands whole on one task. The full rows are
    then joined back on the unique ``record_id``: the wide rows cross the
    network once (for de-duplication) and the join reuses that partitioning.
    """
    keys = [presets.ID_COLUMN, "codigo_participante", "registered_at"]
    cols = list(df.columns) if columns is None else \
        keys + [c for c in columns if c not in keys]
    subs = distinct_submissions(df.select(*[F.col(f"`{c}`") for c in cols]))
    winners = subs.select(
        participant_key(F.col("codigo_participante")).alias("participant_key"),
        "registered_at", presets.ID_COLUMN,
    ).groupBy("participant_key").agg(
        F.max_by(presets.ID_COLUMN, F.struct("registered_at", presets.ID_COLUMN))
        .alias(presets.ID_COLUMN),
        F.count(F.lit(1)).alias("n_submissions"))
    return subs.join(winners, presets.ID_COLUMN).select(
        "participant_key", *[F.col(f"`{c}`") for c in cols], "n_submissions")


def input_tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def ingest_cohort(spark: SparkSession, records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the cohort table (latest submission per participant, all source
    columns) and the quarantine of rows whose label is null or invalid.

    Every run writes a new version under ``out_dir`` and then records it as the
    current one, which is all that ``current_cohort`` reads: a rerun over the same
    input leaves the table as it was. Returns the (cohort, quarantine) paths.
    """
    version = uuid.uuid4().hex
    cohort_path = f"{out_dir}/cohort/v={version}"
    quarantine_path = f"{out_dir}/quarantine/v={version}"
    cohort = latest_submissions(records)
    cohort.write.mode("errorifexists").parquet(cohort_path)
    written = spark.read.parquet(cohort_path)
    bad = written.where(~F.coalesce(F.col(presets.LABEL).isin(*presets.VALID_LABELS),
                                    F.lit(False)))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    (spark.createDataFrame([(version, time.time())], "version STRING, written_at DOUBLE")
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/versions"))
    return cohort_path, quarantine_path


def current_cohort(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cohort table as the last finished ingest left it."""
    version = (spark.read.parquet(f"{out_dir}/versions")
               .agg(F.max_by("version", F.struct("written_at", "version")).alias("v")).first()["v"])
    return spark.read.parquet(f"{out_dir}/cohort/v={version}")


def ingest_case_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the registry, keep each participant's latest submission and
    write the cohort table and the invalid-label quarantine."""
    out_dir = work_path(spark, "ingest", input_tag(folder))
    ingest_cohort(spark, _records(spark, folder), out_dir)
    return current_cohort(spark, out_dir).select(
        "participant_key", "record_id", "centro", "registered_at", "n_submissions",
        presets.LABEL)


def centre_cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: participants, label validity counts, recurrence rate, mean
    age and share of missing BMI in the clean cohort."""
    c = latest_submissions(_records(spark, folder), ["centro", presets.LABEL, "edad", "imc"])
    y = F.col(presets.LABEL)
    valid = y.isin(*presets.VALID_LABELS)
    edad, imc = F.col("edad"), F.col("imc")
    return c.groupBy("centro").agg(
        F.count(F.lit(1)).alias("n_participants"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(y.isNotNull() & ~valid, 1)).alias("n_invalid"),
        F.count(F.when(y.isNull(), 1)).alias("n_null_label"),
        F.avg(F.when(valid, (y == 1).cast("double"))).alias("recurrence_rate"),
        F.avg(F.when(edad.isNotNull() & ~F.isnan(edad) & (edad >= 0), edad)).alias("mean_edad"),
        F.avg((imc.isNull() | F.isnan(imc)).cast("double")).alias("imc_missing_share"))


def _null_cell(c: str, dtype: T.DataType) -> Column:
    x = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def _invalid_cell(c: str, dtype: T.DataType) -> Column:
    x = F.col(f"`{c}`")
    if c in presets.MEASURES and isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNotNull() & ~F.isnan(x) & (x < 0)
    if c == presets.LABEL:
        return x.isNotNull() & ~x.isin(*presets.VALID_LABELS)
    if isinstance(dtype, T.StringType):
        return x.isNotNull() & ((F.trim(x) == "") | (F.trim(x) != x))
    return F.lit(False)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry column: rows, null cells (NaN included) and cells breaking
    the column's rule. One aggregate pass over the table."""
    df = _records(spark, folder)
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.when(_null_cell(f.name, f.dataType), 1)).alias(f"__null{i}"))
        aggs.append(F.count(F.when(_invalid_cell(f.name, f.dataType), 1)).alias(f"__bad{i}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("__n").alias("n_rows"),
                 F.col(f"__null{i}").cast("long").alias("n_null"),
                 F.col(f"__bad{i}").cast("long").alias("n_invalid"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")


def duplicate_submission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: rows, extra exact copies, resubmitted participants and
    participants with two submissions at the same instant."""
    df = _records(spark, folder)
    key = participant_key(F.col("codigo_participante")).alias("participant_key")
    rows = df.groupBy("centro").agg(F.count(F.lit(1)).alias("n_rows"))
    subs = distinct_submissions(df).select(key, "centro", "record_id", "registered_at")
    distinct_rows = subs.groupBy("centro").agg(F.count(F.lit(1)).alias("n_distinct"))
    per_instant = subs.groupBy("participant_key", "registered_at").agg(
        F.count(F.lit(1)).alias("n_at"))
    per_key = per_instant.groupBy("participant_key").agg(
        F.sum("n_at").alias("n_records"), F.max("n_at").alias("max_at"))
    key_centre = subs.select("participant_key", "centro").distinct()
    flags = join_keys(key_centre, per_key, ["participant_key"]).groupBy("centro").agg(
        F.count(F.when(F.col("n_records") >= 2, 1)).alias("n_resubmitted"),
        F.count(F.when(F.col("max_at") >= 2, 1)).alias("n_same_instant"))
    return (join_keys(join_keys(rows, distinct_rows, ["centro"], "left"), flags, ["centro"], "left")
            .select("centro", "n_rows",
                    (F.col("n_rows") - F.coalesce("n_distinct", F.lit(0))).alias("n_extra_copies"),
                    F.coalesce("n_resubmitted", F.lit(0)).cast("long").alias("n_resubmitted"),
                    F.coalesce("n_same_instant", F.lit(0)).cast("long").alias("n_same_instant")))


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each participant's consecutive submissions (by registered_at, then
    record_id), one row per column whose value changed. A participant has a handful
    of submissions, so one pass over each key's rows in order is small."""
    df = _records(spark, folder)
    compared = [f for f in df.schema.fields if f.name not in ("record_id", "registered_at")]
    order = Window.partitionBy("participant_key").orderBy("registered_at", "record_id")
    values = F.struct("record_id", *[F.col(f"`{f.name}`").alias(f"v{i}")
                                     for i, f in enumerate(compared)])
    pairs = (distinct_submissions(df)
             .withColumn("participant_key", participant_key(F.col("codigo_participante")))
             .select("participant_key", values.alias("next"), F.lag(values).over(order).alias("prev"))
             .where(F.col("prev").isNotNull())
             .select("participant_key", F.col("prev.record_id").alias("prev_record_id"),
                     F.col("next.record_id").alias("next_record_id"),
                     *[F.col(f"{side}.v{i}").alias(f"{side[0]}{i}")
                       for i in range(len(compared)) for side in ("prev", "next")]))
    changes = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"p{i}").cast("string").alias("prev_value"),
                 F.col(f"n{i}").cast("string").alias("next_value"),
                 (~F.col(f"p{i}").eqNullSafe(F.col(f"n{i}"))).alias("changed"))
        for i, f in enumerate(compared)])
    return (pairs.select("participant_key", "prev_record_id", "next_record_id",
                         F.explode(F.filter(changes, lambda s: s["changed"])).alias("c"))
            .select("participant_key", "prev_record_id", "next_record_id", "c.column_name",
                    "c.prev_value", "c.next_value"))


def approx_marker_quantiles(spark: SparkSession, folder: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Per hospital: exact count and approximate 50th, 90th and 99th percentile
    of the tumour marker over valid (non-negative) values. The sketch's rank
    error is at most n / accuracy."""
    x = F.col("valor_de_ca125")
    df = _records(spark, folder).where(x.isNotNull() & ~F.isnan(x) & (x >= 0))
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("centro").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "centro", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_participants(spark: SparkSession, folder: str,
                                 rsd: float = 0.008) -> DataFrame:
    """Per hospital: exact row count and a HyperLogLog++ estimate of distinct
    participant keys (relative standard deviation ``rsd``)."""
    df = _records(spark, folder)
    return df.groupBy("centro").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(participant_key(F.col("codigo_participante")), rsd)
        .alias("n_approx"))


def label_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows with a valid 0/1 label, copies kept."""
    return keep_valid_labels(_records(spark, folder)).select("record_id", presets.LABEL)
