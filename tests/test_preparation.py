"""Properties of the seeded splits: disjoint, complete, balanced per class, and
unchanged by how the input is partitioned."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohort_risk.operators import clustering
from cohort_risk.operators.prepare import label_filter
from cohort_risk.plans import preparation
from cohort_risk.plans.preparation import (holdout_quotas, ordered_fold_sizes,
                                           ordered_kfold_of, repeated_kfold_of,
                                           stratified_split_of)


def _rows(spark, n0=137, n1=41):
    data = [(i, 0) for i in range(n0)] + [(10_000 + i, 1) for i in range(n1)]
    return spark.createDataFrame(data, "record_id BIGINT, label INT")


def test_holdout_quotas_largest_remainder():
    assert holdout_quotas({0: 137, 1: 41}) == {0: 28, 1: 8}
    assert sum(holdout_quotas({0: 5, 1: 5}).values()) == 2
    assert holdout_quotas({0: 0, 1: 0}) == {0: 0, 1: 0}


def test_stratified_split_complete_and_stable(spark):
    rows = _rows(spark)
    a = {r["record_id"]: (r["label"], r["split"]) for r in stratified_split_of(rows).collect()}
    b = {r["record_id"]: (r["label"], r["split"])
         for r in stratified_split_of(rows.repartition(7)).collect()}
    assert a == b and len(a) == 178
    test = Counter(label for label, split in a.values() if split == "test")
    assert test == Counter({0: 28, 1: 8})


def test_repeated_kfold_partitions_each_repeat(spark):
    rows = _rows(spark)
    folds = repeated_kfold_of(rows, k=5, repeats=3, seed=73).collect()
    for r in range(3):
        in_repeat = [x for x in folds if x["repeat_no"] == r]
        assert sorted(x["record_id"] for x in in_repeat) == sorted(
            x["record_id"] for x in rows.collect())
        for label in (0, 1):
            sizes = Counter(x["fold"] for x in in_repeat if x["label"] == label)
            assert max(sizes.values()) - min(sizes.values()) <= 1
        totals = Counter(x["fold"] for x in in_repeat)
        assert max(totals.values()) - min(totals.values()) <= 1
    first = {(x["repeat_no"], x["record_id"]): x["fold"] for x in folds}
    again = {(x["repeat_no"], x["record_id"]): x["fold"]
             for x in repeated_kfold_of(rows.repartition(5), k=5, repeats=3, seed=73).collect()}
    assert first == again


def test_ordered_kfold_blocks_follow_row_order(spark):
    rows = _rows(spark)
    out = ordered_kfold_of(rows, k=5).collect()
    sizes = ordered_fold_sizes({0: 137, 1: 41}, 5)
    for label in (0, 1):
        mine = sorted((x["record_id"], x["fold"]) for x in out if x["label"] == label)
        folds = [f for _, f in mine]
        assert folds == sorted(folds)
        assert [folds.count(i) for i in range(5)] == sizes[label]


def test_training_table_has_no_leaky_columns(spark, sf001):
    dropped = {r[0] for r in preparation.leakage_drop(spark, sf001).collect()}
    kept = {r[0] for r in preparation.column_drop(spark, sf001).collect()}
    assert not dropped & kept
    assert {"fecha_recidiva", "estado_actual", "causa_muerte", "dias_libre"} <= dropped
    labels = preparation.labelled_rows(spark, sf001).select(
        F.collect_set("label")).first()[0]
    assert set(labels) <= {0, 1}


def test_restarts_of_kmeans_share_their_passes(spark):
    """Two made-up heaps of points; each pass over the rows is one job for all restarts."""
    rows = spark.range(200).selectExpr(
        "CAST(id % 10 AS double) AS a", "IF(id < 100, 0, 50) + CAST(id % 7 AS double) AS b")
    spark.sparkContext.setJobGroup("kmeans", "restarts")
    centres, cost = clustering.kmeans_fit(rows, ["a", "b"], {"a": 0.0, "b": 0.0},
                                          {"a": (0.0, 1.0), "b": (0.0, 1.0)}, restarts=20)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    points = np.array(rows.collect())
    far = ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)
    means = [points[far.argmin(axis=1) == i].mean(axis=0) for i in range(2)]
    assert np.allclose(centres, means) and np.isclose(cost, far.min(axis=1).sum())
    assert sorted(round(c[1] / 50) for c in centres) == [0, 1] and len(jobs) < 40


def test_points_are_added_to_their_nearest_centre():
    random = np.random.default_rng(4)
    x, centres = random.integers(-3, 4, (5000, 2)).astype(float), random.integers(-3, 4, (6, 3, 2)).astype(float)
    sums = clustering.sums_by_centre(x, centres)
    for own, found in zip(centres, sums):
        nearest = ((x[:, None] - own) ** 2).sum(axis=2).argmin(axis=1)  # the first on ties
        for i in range(3):
            assert found[i].tolist() == [*x[nearest == i].sum(axis=0), (nearest == i).sum()]


def test_short_rows_give_the_whole_matrix(spark):
    """Made-up submissions with gaps, odd spellings and copies."""
    cells = [(1, 50.0, "G1", "sí", 0), (2, None, "G1 ", None, 1), (3, float("nan"), None, "sí", 1),
             (4, -1.0, "G2", "no", 0), (5, 7.5, "g1", "Sí", 1)]
    rows = spark.createDataFrame(cells, "record_id long, edad double, grado string, diabetis string, recidiva int")
    spec = preparation.matrix_spec(rows)
    coded = preparation.coded_rows(rows.union(rows), spec)
    wide = preparation.wide_matrix(rows, spec)
    found = preparation.matrix_of_codes(coded, spec)
    assert found.columns == wide.columns and len(spec.features) == 1 + 3 + 2
    assert sorted(found.collect()) == sorted(wide.collect())
