"""Uploaded lines scored as they arrive, with the stored model.

Type inference cannot wait for the whole table, so the seven measures are
parsed as decimals (missing tokens and anything else become null). Scored
lines are appended to a table and lines that cannot be scored are appended to
a quarantine, both through the epoch-committed sink, with progress
checkpointed so a restart neither loses nor doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.plans.stored_model import load_stored_model, score_lines
from cohort_risk.plans.uploads import LINE_KEYS, line_reason
from cohort_risk.session import run_path
from cohort_risk.sources.tables import read_stream, table_path
from cohort_risk.sources.uploads import to_number

SCORED_SCHEMA = ("batch_id BIGINT, line_no INT, risk_prob DOUBLE, risk_class INT, "
                 "risk_band STRING")
QUARANTINE_SCHEMA = "batch_id BIGINT, line_no INT, reason STRING"


def start_scoring(spark: SparkSession, source: str, model_folder: str, out_dir: str,
                  checkpoint: str, available_now: bool = True, max_files: int | None = None):
    from cohort_risk.streaming.sink import EpochSink

    ensemble, stage = load_stored_model(spark, model_folder)
    stream = read_stream(spark, source, max_files)
    reason = line_reason(stream)
    typed = stream.select(
        *[to_number(F.col(f"`{c}`")).alias(c) if c in presets.UPLOAD_MEASURES else F.col(f"`{c}`")
          for c in stream.columns], reason.alias("__reason"))
    scored = score_lines(typed, ensemble, stage)
    scored_sink, quarantine_sink = EpochSink(f"{out_dir}/scored"), EpochSink(f"{out_dir}/quarantine")

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            scored_sink.write(batch.select(*LINE_KEYS, "risk_prob", "risk_class", "risk_band"),
                              epoch)
            quarantine_sink.write(batch.where(F.col("__reason").isNotNull())
                                  .select(*LINE_KEYS, F.col("__reason").alias("reason")), epoch)
        finally:
            batch.unpersist()

    writer = (scored.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), scored_sink, quarantine_sink


def stream_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Score the uploads as a stream; return the final scored table."""
    work = run_path(spark, "stream_score_uploads")
    query, scored, _ = start_scoring(spark, table_path(folder, "score_uploads"), folder,
                                     f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return scored.read_appended(spark, SCORED_SCHEMA)
