"""Registry submissions as a stream, upserted into the cohort table.

The stream is deduplicated on ``record_id`` and aggregated per participant key
in Spark's state store (the latest submission by registered_at then record_id,
and the count of distinct submissions); both operators checkpoint their state,
so a restart resumes where the last committed batch ended. Each batch's
updated keys are appended to the cohort table, whose readers take the newest row
of each key, so a batch writes only what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_risk import presets
from cohort_risk.plans.registry import participant_key
from cohort_risk.session import run_path
from cohort_risk.sources.tables import read_stream, table_path
from cohort_risk.streaming.sink import EpochSink

OUTPUT = ["participant_key", "record_id", "centro", "registered_at", "n_submissions",
          presets.LABEL]


def start_case_upserts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None):
    """Start the upsert stream from the Parquet files under ``source``."""
    stream = read_stream(spark, source, max_files)
    cols = stream.columns
    latest = (stream.dropDuplicates([presets.ID_COLUMN])
              .withColumn("participant_key", participant_key(F.col("codigo_participante")))
              .groupBy("participant_key")
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]),
                            F.struct("registered_at", presets.ID_COLUMN)).alias("s"),
                   F.count(F.lit(1)).alias("n_submissions")))
    sink = EpochSink(table_dir)

    def merge(batch: DataFrame, epoch: int) -> None:
        sink.write(batch.select("participant_key", "s.*", "n_submissions"), epoch)

    writer = (latest.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def cohort_table(spark: SparkSession, table_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current cohort table written by the upsert stream, or the given columns of it.

    The newest row of a key is chosen as a whole, so columns that are dropped only
    afterwards would still be read and shuffled.
    """
    sink = EpochSink(table_dir)
    done = sink.latest_epoch(spark)
    if done is None:
        raise ValueError(f"no committed cohort table under {table_dir}")
    schema = spark.read.parquet(sink.data_path(*done)).schema
    if columns is None:
        return sink.read_latest(spark, schema, ["participant_key"])
    needed = T.StructType([f for f in schema if f.name in {"participant_key", *columns}])
    return sink.read_latest(spark, needed, ["participant_key"]).select(*[F.col(f"`{c}`") for c in columns])


def stream_case_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the registry into the cohort table and return the final table."""
    work = run_path(spark, "stream_case_upserts")
    query, _ = start_case_upserts(spark, table_path(folder, "case_records"), f"{work}/cohort",
                                  f"{work}/checkpoint")
    query.awaitTermination()
    return cohort_table(spark, f"{work}/cohort", OUTPUT)
