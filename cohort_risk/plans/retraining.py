"""Refitting the model with the number of trees that cross-validation logged.

The logged loss curves give the tree count, so a refit takes one fit instead of a new
cross-validation. New and stored model are judged on the same patients by the code that
scores uploads, the new one as read back from its saved bundle.
"""

from __future__ import annotations

import math
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import metrics
from cohort_risk.functions.ranking import running_totals
from cohort_risk.operators import boosting
from cohort_risk.operators.clustering import ClusterStage
from cohort_risk.operators.prepare import label_filter
from cohort_risk.operators.trees import TreeEnsemble
from cohort_risk.plans.evaluation import early_stopping_from
from cohort_risk.plans.preparation import stratified_split_of
from cohort_risk.plans.registry import input_tag, latest_submissions
from cohort_risk.plans.stored_model import load_stored_model, score_records
from cohort_risk.plans.training import (TrainingConfig, fit_matrix, fit_trees, labelled_rows_from,
                                        load_bundle, save_bundle)
from cohort_risk.session import run_path, work_path
from cohort_risk.sources.tables import read_table

#: One in so many patients, those registered last, judges a retrained model.
NEWEST_ONE_IN = 5

Model = tuple[TreeEnsemble, ClusterStage | None]


def logged_tree_count(rounds: DataFrame) -> int:
    """Mean best round over the folds of the newest logged run, rounded down, and at least 1."""
    newest = rounds.agg(F.max("run_id")).first()[0]
    best = early_stopping_from(rounds.filter(F.col("run_id") == F.lit(newest))).agg(
        F.avg("best_iteration")).first()[0]
    return max(1, math.floor(best or 0))


def refit(rows: DataFrame, n_trees: int, cfg: TrainingConfig, work: str) -> str | None:
    """Fit vocabulary, pruning, clusters and trees on these rows alone; the path of the saved bundle.

    None if the rows lack one of the two labels, as there is nothing to learn then.
    """
    if not all(boosting.class_counts(rows)):
        return None
    fit = fit_matrix(rows, cfg)
    return save_bundle(rows.sparkSession, fit.bundle(fit_trees(fit, n_trees, cfg, work)), f"{work}/bundle")


def judged(rows: DataFrame, models: dict[str, Model]) -> dict[str, tuple[float | None, float | None]]:
    """AUC and Brier score of each model on the same labelled rows; None where undefined."""
    scored = reduce(DataFrame.unionByName, [
        score_records(rows, *model, keep=["label"]).select(F.lit(name).alias("model"), "label", "prob")
        for name, model in models.items()]).checkpoint()
    auc = {r["model"]: r["auc"] for r in metrics.roc_auc(scored, ["model"], "label", "prob").collect()}
    brier = {r["model"]: r["brier"]
             for r in metrics.brier_score(scored, ["model"], "label", "prob").collect()}
    return {name: (auc.get(name), brier.get(name)) for name in models}


def _loaded(spark: SparkSession, path: str | None) -> dict[str, Model]:
    if path is None:
        return {}
    bundle = load_bundle(spark, path)
    return {"new": (bundle.model, bundle.stage)}


def final_refit(spark: SparkSession, folder: str, cfg: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Refit on the training rows with the logged tree count; its size and quality on the holdout."""
    rows = stratified_split_of(labelled_rows_from(read_table(spark, folder, "case_records")),
                               test_size=cfg.test_size, seed=cfg.seed).checkpoint()
    train, test = (rows.filter(F.col("split") == part) for part in ("train", "test"))
    n_trees = logged_tree_count(read_table(spark, folder, "boost_rounds"))
    path = refit(train, n_trees, cfg, run_path(spark, "final_refit"))
    auc, brier = judged(test, _loaded(spark, path))["new"] if path else (None, None)
    return spark.createDataFrame(
        [(train.count(), test.count(), n_trees, auc, brier, path)],
        "n_train BIGINT, n_test BIGINT, n_trees INT, auc DOUBLE, brier DOUBLE, bundle_path STRING")


def newest_patients(rows: DataFrame) -> DataFrame:
    """Adds ``newest``, true for the fifth of the rows (rounded up) that was registered last."""
    n = rows.count()
    before = running_totals(
        rows.select("record_id", "registered_at", F.lit(1).alias("one"), F.lit(0).alias("all")), ["all"],
        ["registered_at", "record_id"], ["one"])
    newest = F.col("before_one") >= n - math.ceil(n / NEWEST_ONE_IN)
    return rows.join(before.select("record_id", newest.alias("newest")), "record_id")


def current_bundle(spark: SparkSession, folder: str) -> str | None:
    """The path of the bundle promoted last by a retraining on this folder; None if none was."""
    return (spark.read.parquet(work_path(spark, "retrainings", input_tag(folder))).filter("promoted")
            .agg(F.max_by("bundle_path", "judged_at")).first()[0])


def retrain_and_promote(spark: SparkSession, folder: str,
                        cfg: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Refit on all but the newest patients and promote the new model if it ranks these better.

    Every retraining is logged with its bundle; the one promoted last is the current bundle.
    """
    records = read_table(spark, folder, "case_records")
    cohort = label_filter(latest_submissions(records)).select(
        *records.columns, F.col(presets.LABEL).cast("int").alias("label"))
    rows = newest_patients(cohort.checkpoint()).checkpoint()
    train, test = rows.filter("NOT newest").drop("newest"), rows.filter("newest").drop("newest")
    n_trees = logged_tree_count(read_table(spark, folder, "boost_rounds"))
    path = refit(train, n_trees, cfg, run_path(spark, "retrain"))
    found = judged(test, {"stored": load_stored_model(spark, folder), **_loaded(spark, path)})
    (old_auc, old_brier), (new_auc, new_brier) = found["stored"], found.get("new", (None, None))
    promoted = None not in (old_auc, new_auc) and new_auc > old_auc
    (spark.createDataFrame([(path, promoted, time.time())],
                           "bundle_path STRING, promoted BOOLEAN, judged_at DOUBLE")
     .coalesce(1).write.mode("append").parquet(work_path(spark, "retrainings", input_tag(folder))))
    return spark.createDataFrame(
        [(train.count(), test.count(), test.filter("label = 1").count(), n_trees, old_auc, old_brier,
          new_auc, new_brier, promoted)],
        "n_train BIGINT, n_test BIGINT, n_pos BIGINT, n_trees INT, stored_auc DOUBLE, stored_brier DOUBLE, "
        "new_auc DOUBLE, new_brier DOUBLE, promoted BOOLEAN")
