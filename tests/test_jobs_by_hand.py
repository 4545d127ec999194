"""Registry, upload and stored-model jobs on small tables with expected values worked out
by hand or by plain Python. The altered rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from cohort_risk.plans import evaluation, preparation, registry, stored_model
from cohort_risk.sources.tables import read_table
from cohort_risk.streaming.sink import EpochSink


def folder_with(spark, base: str, **tables) -> str:
    """A folder that holds these tables, and links to the others of ``base``."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(base):
        if name[:-8] in tables:
            tables[name[:-8]].write.parquet(f"{out}/{name}")
        else:
            os.symlink(f"{base}/{name}", f"{out}/{name}")
    return out


def test_class_weight_has_both_labels(spark, sf001):
    records = read_table(spark, sf001, "case_records")
    want = records.filter("recidiva IN (0, 1)").dropDuplicates(["record_id"])
    n0, n1 = want.filter("recidiva = 0").count(), want.filter("recidiva = 1").count()
    rows = {tuple(r) for r in preparation.class_weight(spark, sf001).collect()}
    assert rows == {(0, n0, 1.0), (1, n1, n0 / n1)}
    none = folder_with(spark, sf001, case_records=records.filter("recidiva = 0"))
    assert {tuple(r) for r in preparation.class_weight(spark, none).collect()} == {
        (0, n0, 1.0), (1, 0, None)}


def test_stored_model_parts_need_only_their_tables(spark, odd):
    n = read_table(spark, odd, "case_records").count()
    assert stored_model.cluster_assign(spark, odd).count() == n
    assert stored_model.centroid_distances(spark, odd).count() == n
    features = stored_model.align_features(spark, odd).select("feature", "position").distinct()
    assert features.count() == read_table(spark, odd, "tree_nodes").select("feature") \
        .dropna().distinct().count()


def test_ingest_can_be_run_again(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, sf001, "case_records")
    for _ in range(2):
        registry.ingest_cohort(spark, records, out)
        cohort = registry.current_cohort(spark, out)
        assert cohort.count() == cohort.select("participant_key").distinct().count()


def test_resubmissions_list_what_changed(spark, sf001):
    first = read_table(spark, sf001, "case_records").filter("edad > 0").limit(1)
    other = (first.withColumn("record_id", F.lit(5).cast("long"))
             .withColumn("codigo_participante", F.lower("codigo_participante"))
             .withColumn("edad", F.lit(41.5)).withColumn("grado", F.lit(None).cast("string")))
    third = other.withColumn("record_id", F.lit(7).cast("long")) \
        .withColumn("registered_at", F.expr("registered_at + interval 1 day"))
    table = first.withColumn("record_id", F.lit(3).cast("long")).withColumn("grado", F.lit("G1")) \
        .unionByName(other).unionByName(other).unionByName(third)
    rows = registry.resubmission_changes(
        spark, folder_with(spark, sf001, case_records=table)).collect()
    code = first.first().codigo_participante
    want = {(3, 5, "edad", str(first.first().edad), "41.5"), (3, 5, "grado", "G1", None)}
    if code != code.lower():
        want.add((3, 5, "codigo_participante", code, code.lower()))
    assert {tuple(r)[1:] for r in rows} == want


def test_field_alert_boundaries(spark):
    from cohort_risk.functions import rules
    from cohort_risk.sources.uploads import is_missing, to_number

    cases = {("edad", "80"): "normal", ("edad", "80.5"): "warning", ("imc", "24.9"): "normal",
             ("imc", "25"): "warning", ("imc", "30"): "critical", ("imc", "-1"): "critical",
             ("imc", "NA"): "normal", ("x", "SI"): "critical", ("x", "no"): "normal",
             ("x", "G3"): "neutral"}
    df = spark.createDataFrame([(f, v) for f, v in cases], "field string, value string")
    graded = df.select("field", "value", rules.field_alert(
        F.col("field"), F.col("value"), to_number(F.col("value")),
        is_missing(F.col("value")))["severity"].alias("s")).collect()
    assert {(r.field, r.value): r.s for r in graded} == cases


def test_pruning_keeps_the_feature_closer_to_the_label():
    corr = np.array([[1, .96, .2, .5], [.96, 1, .95, .4], [.2, .95, 1, .9], [.5, .4, .9, 1]])
    assert preparation.pruned_features(["a", "b", "c"], corr) == ["b"]
    corr[0, 3] = corr[1, 3]  # equal relation: the earlier one goes
    assert preparation.pruned_features(["a", "b", "c"], corr) == ["a"]


def test_top_factor_follows_the_largest_attribution(spark, sf001):
    best = {}
    for r in stored_model.shap_values(spark, sf001).collect():
        best.setdefault(r.record_id, []).append((abs(r.attribution), r.feature, r.attribution > 0))
    for r in stored_model.top_factor(spark, sf001).collect():
        top = max(a for a, _, _ in best[r.record_id])
        assert r.top_factor in {f"{f} ({'+' if up else '-'})" for a, f, up in best[r.record_id]
                                if a == top}


def test_reviews_follow_the_care_plan(spark, sf001):
    rows = stored_model.review_workload(spark, sf001)
    total = rows.agg(*[F.sum(f"n_{b}") for b in ("high", "intermediate", "low", "reviews")]).first()
    lines = read_table(spark, sf001, "score_uploads").distinct()
    folder = folder_with(spark, sf001, score_uploads=lines)
    bands = {r.risk_band: r["count"] for r in
             stored_model.score_with_fixed_model(spark, folder).groupBy("risk_band").count().collect()}
    high, middle, low = (bands.get(b, 0) for b in ("high", "intermediate", "low"))
    assert tuple(total) == (8 * high, 4 * middle, 2 * low, 8 * high + 4 * middle + 2 * low)


def test_calibrated_scores_keep_every_holdout_row(spark, sf001):
    scores = read_table(spark, sf001, "model_scores").filter("split = 'holdout'")
    folder = folder_with(spark, sf001, model_scores=scores)
    rows = evaluation.calibrated_proba(spark, folder).collect()
    assert len(rows) == scores.count() > 0 and all(r.calibrated is None for r in rows)


def test_sink_raises_what_is_not_a_missing_log(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, schema = EpochSink(root), "k string, v int"
    assert sink.commits(spark) == []
    sink.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    sink.write(spark.createDataFrame([("b", 2)], schema), 1)
    assert spark.read.parquet(sink.data_path(*sink.commits(spark)[1])).count() == 1
    latest = sink.read_latest(spark, spark.createDataFrame([], schema).schema, ["k"])
    assert {tuple(r) for r in latest.collect()} == {("a", 1), ("b", 2)}
    broken = EpochSink(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    os.makedirs(f"{broken.root}/_commits")
    with open(f"{broken.root}/_commits/part-0.parquet", "w") as file:
        file.write("made up, not Parquet")
    with pytest.raises(Exception) as error:
        broken.commits(spark)
    assert not (isinstance(error.value, AnalysisException)
                and error.value.getCondition() == "PATH_NOT_FOUND")


def test_reviews_count_from_the_month_in_utc(spark, sf001):
    """The same lines, whatever the zone of the session."""
    folder = folder_with(spark, sf001, score_uploads=read_table(spark, sf001, "score_uploads").limit(20)
                         .withColumn("uploaded_at", F.lit("2024-03-01T02:00:00Z").cast("timestamp")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        months = {str(r.month) for r in stored_model.review_workload(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "2025-03-01" in months and "2025-02-01" not in months and max(months) == "2026-03-01"
