"""Early stopping tracked over a stream of logged boosting rounds.

Rounds of one cross-validation fold may arrive late and out of order, so each
fold keeps its logged curve (at most the round limit of points) in Spark's
state store; every batch that touches a fold recomputes its best round and
stop from the whole curve, and the per-fold results are merged into a table
by fold key. State and progress are checkpointed, so a restart neither loses
nor doubles rounds (a re-delivered round replaces its own copy).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from cohort_risk import presets
from cohort_risk.session import ensure_importable, run_path
from cohort_risk.sources.tables import read_stream, table_path
from cohort_risk.streaming.sink import EpochSink

KEYS = ["run_id", "repeat_no", "fold"]
OUTPUT_SCHEMA = ("run_id BIGINT, repeat_no INT, fold INT, n_rounds BIGINT, best_iteration INT, "
                 "best_logloss DOUBLE, stop_iteration INT")
STATE_SCHEMA = "iterations ARRAY<INT>, losses ARRAY<DOUBLE>"


def curve_summary(iterations: np.ndarray, losses: np.ndarray,
                  patience: int = presets.PATIENCE) -> tuple[int, float, int | None]:
    """(best iteration, its loss, stop iteration or None) of one curve: a round
    improves when its loss is strictly below every earlier one; the stop is the
    first round at least ``patience`` rounds after the last improvement."""
    order = np.argsort(iterations, kind="stable")
    it, loss = iterations[order], losses[order]
    prior = np.concatenate([[np.inf], np.minimum.accumulate(loss)[:-1]])
    improves = loss < prior
    last_imp = np.maximum.accumulate(np.where(improves, it, np.iinfo(np.int64).min))
    hits = np.nonzero(it - last_imp >= patience)[0]
    stop = int(it[hits[0]]) if len(hits) else None
    ok = improves & ((it <= stop) if stop is not None else True)
    k = np.nonzero(ok)[0][-1]
    return int(it[k]), float(loss[k]), stop


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    its, losses = ([], [])
    if state.exists:
        its, losses = list(state.get[0]), list(state.get[1])
    seen = dict(zip(its, losses))
    for pdf in batches:
        for i, v in zip(pdf["iteration"].tolist(), pdf["val_logloss"].tolist()):
            seen[int(i)] = float(v)
    it = np.array(list(seen.keys()), dtype=np.int64)
    lo = np.array(list(seen.values()), dtype=np.float64)
    state.update((it.tolist(), lo.tolist()))
    best, best_loss, stop = curve_summary(it, lo)
    yield pd.DataFrame([{"run_id": key[0], "repeat_no": key[1], "fold": key[2],
                         "n_rounds": len(it), "best_iteration": best, "best_logloss": best_loss,
                         "stop_iteration": stop}]).astype({"stop_iteration": "Int32"})


def start_early_stopping(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    stream = read_stream(spark, source, max_files)
    ensure_importable(spark)
    per_fold = stream.groupBy(*KEYS).applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    sink = EpochSink(table_dir)

    def merge(batch: DataFrame, epoch: int) -> None:
        updates = batch.persist()
        try:
            prev = sink.read_snapshot(batch.sparkSession, updates.schema, before=epoch)
            merged = prev.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates)
            sink.write(merged, epoch)
        finally:
            updates.unpersist()

    writer = (per_fold.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def stream_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Track the logged rounds as a stream; return the final per-fold table."""
    work = run_path(spark, "stream_early_stopping")
    query, sink = start_early_stopping(spark, table_path(folder, "boost_rounds"),
                                       f"{work}/folds", f"{work}/checkpoint")
    query.awaitTermination()
    return sink.read_snapshot(spark, OUTPUT_SCHEMA)
