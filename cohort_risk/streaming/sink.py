"""An exactly-once Parquet sink for ``foreachBatch``.

Each micro-batch is written to a fresh folder ``data/epoch=N/attempt=ID`` and
then recorded in an append-only commit log ``_commits``. A batch that Spark
replays after a restart (same epoch, same input offsets, same content) gets a
new attempt folder; readers take exactly one committed attempt per epoch, so a
replay is neither lost nor doubled. Nothing is ever overwritten or deleted.

Three reading modes:

* ``read_appended``: the union of every epoch's rows (an append-only table);
* ``read_latest``: the newest row of each key (each batch writes only the keys it
  changed);
* ``read_snapshot``: the rows of the latest committed epoch (a table rewritten
  as a whole by each batch).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_SCHEMA = "epoch BIGINT, attempt STRING, committed_at DOUBLE"


class EpochSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def data_path(self, epoch: int, attempt: str) -> str:
        return f"{self.root}/data/epoch={epoch}/attempt={attempt}"

    def write(self, df: DataFrame, epoch: int) -> str:
        """Write one batch and commit it; returns the attempt id."""
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(self.data_path(epoch, attempt))
        spark = df.sparkSession
        spark.createDataFrame([(int(epoch), attempt, time.time())], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return attempt

    def commits(self, spark: SparkSession) -> list[tuple[int, str]]:
        """One (epoch, attempt) per committed epoch: the first attempt committed.
        The commit log has one small row per micro-batch. Only a missing log counts
        as empty; any other error is raised."""
        try:
            log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        w = Window.partitionBy("epoch").orderBy("committed_at", "attempt")
        first = log.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
        return sorted((int(r["epoch"]), r["attempt"]) for r in first.collect())

    def latest_epoch(self, spark: SparkSession, before: int | None = None) -> tuple[int, str] | None:
        done = [c for c in self.commits(spark) if before is None or c[0] < before]
        return done[-1] if done else None

    def read_appended(self, spark: SparkSession, schema) -> DataFrame:
        paths = [self.data_path(e, a) for e, a in self.commits(spark)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def read_latest(self, spark: SparkSession, schema, keys: list[str]) -> DataFrame:
        """The row of the newest epoch for each key."""
        paths = [self.data_path(e, a) for e, a in self.commits(spark)]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = (spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)
                .withColumn("__epoch", F.col("epoch").cast("long")))
        names = [f.name for f in rows.schema.fields if f.name not in ("epoch", "attempt", "__epoch")]
        return (rows.groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in names if c not in keys]),
                              "__epoch").alias("row")).select(*keys, "row.*"))

    def read_snapshot(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        last = self.latest_epoch(spark, before)
        if last is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.data_path(*last))
