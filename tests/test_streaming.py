"""Streams give the batch answer, also when stopped and restarted midway from
their checkpoint with more files arriving in between."""

import datetime
import tempfile

from pyspark.sql import functions as F

from cohort_risk.plans import evaluation, registry
from cohort_risk.sources.tables import read_table
from cohort_risk.streaming.early_stopping import OUTPUT_SCHEMA, start_early_stopping
from cohort_risk.streaming.upserts import OUTPUT, cohort_table, start_case_upserts


def _two_drops(df, split_col, source):
    """Write the rows in two arrivals: first half of the ids, then the rest."""
    mid = df.select(F.percentile_approx(split_col, 0.5)).first()[0]
    df.where(F.col(split_col) <= mid).repartition(3).write.parquet(f"{source}/part=1")
    return lambda: df.where(F.col(split_col) > mid).repartition(3).write.parquet(
        f"{source}/part=2")


def test_case_upserts_survive_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "case_records")
    second = _two_drops(records, "record_id", f"{work}/src")
    q, _ = start_case_upserts(spark, f"{work}/src", f"{work}/cohort", f"{work}/ck", max_files=2)
    q.awaitTermination()
    second()
    q, _ = start_case_upserts(spark, f"{work}/src", f"{work}/cohort", f"{work}/ck", max_files=2)
    q.awaitTermination()
    got = cohort_table(spark, f"{work}/cohort").select(*OUTPUT)
    want = registry.ingest_case_records(spark, odd).select(*OUTPUT)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_case_upserts_read_only_the_columns_asked_for(spark, capsys):
    """Made-up submissions in two arrivals: null codes, a copy in each arrival, a late older
    submission and a column that the report leaves out."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ("record_id long, codigo_participante string, centro string, registered_at timestamp, "
              "recidiva int, comentarios string")
    day = [datetime.datetime(2020, 1, d) for d in range(1, 6)]
    first = [(1, " p1", "C1", day[2], 0, "a"), (1, " p1", "C1", day[2], 0, "a"),
             (2, None, "C1", day[1], None, None)]
    later = [(1, " p1", "C1", day[2], 0, "a"), (3, "P1 ", "C2", day[0], 1, "b"),
             (4, None, None, day[3], 1, "c"), (5, "", "C3", day[0], 0, "d")]
    for rows in (first, later):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
        q, _ = start_case_upserts(spark, f"{work}/src", f"{work}/cohort", f"{work}/ck")
        q.awaitTermination()
    found = cohort_table(spark, f"{work}/cohort", OUTPUT)
    assert found.columns == OUTPUT
    assert {r.participant_key: (r.record_id, r.centro, r.n_submissions, r.recidiva)
            for r in found.collect()} == {"P1": (1, "C1", 2, 0), None: (4, None, 2, 1), "": (5, "C3", 1, 0)}
    whole = cohort_table(spark, f"{work}/cohort")
    assert {"codigo_participante", "comentarios", *OUTPUT} == set(whole.columns)
    assert sorted(map(str, whole.select(*OUTPUT).collect())) == sorted(map(str, found.collect()))
    found.explain()
    assert "comentarios" not in capsys.readouterr().out


def test_early_stopping_survives_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rounds = read_table(spark, odd, "boost_rounds")
    second = _two_drops(rounds, "iteration", f"{work}/src")
    q, _ = start_early_stopping(spark, f"{work}/src", f"{work}/folds", f"{work}/ck", max_files=2)
    q.awaitTermination()
    second()
    q, sink = start_early_stopping(spark, f"{work}/src", f"{work}/folds", f"{work}/ck",
                                   max_files=2)
    q.awaitTermination()
    batch = evaluation.early_stopping(spark, odd)
    got = sink.read_snapshot(spark, batch.schema).select(*batch.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_small_files_share_a_batch(spark):
    """Ten small files of made-up rounds, and one that comes later."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rounds = spark.range(100).selectExpr(
        "1L AS run_id", "0 AS repeat_no", "CAST(id % 3 AS int) AS fold", "CAST(id AS int) AS iteration",
        "1 / (1 + id) AS val_logloss")
    for n_files, batches in ((10, 1), (1, 2)):
        rounds.repartition(n_files).write.mode("append").parquet(f"{work}/src")
        q, sink = start_early_stopping(spark, f"{work}/src", f"{work}/folds", f"{work}/ck")
        q.awaitTermination()
        assert len(sink.commits(spark)) == batches
    assert {r.n_rounds for r in sink.read_snapshot(spark, OUTPUT_SCHEMA).collect()} == {33, 34}
