"""Reports over logged training output: ``model_scores`` (per-row predictions
of each run, on the holdout and on cross-validation folds) and
``boost_rounds`` (validation log-loss per boosting round and fold).

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import metrics, rules
from cohort_risk.functions.joins import join_keys
from cohort_risk.operators.calibration import curve_value, isotonic_curves
from cohort_risk.operators.calibration import isotonic_fit as fit_isotonic
from cohort_risk.sources.tables import read_table


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).where(F.col("split") == "holdout")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of raw scores per run and split."""
    df = _scores(spark, folder).select("run_id", "split", "label", "prob_raw")
    return metrics.roc_auc(df, ["run_id", "split"], "label", "prob_raw")


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score of raw probabilities per run and split."""
    return metrics.brier_score(_scores(spark, folder), ["run_id", "split"], "label", "prob_raw")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Log-loss of raw probabilities per run and split."""
    return metrics.log_loss(_scores(spark, folder), ["run_id", "split"], "label", "prob_raw")


def approx_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per run and split from a thousand equal-frequency score bins."""
    df = _scores(spark, folder).select("run_id", "split", "label", "prob_raw")
    return metrics.approx_roc_auc(df, ["run_id", "split"], "label", "prob_raw", bins=1000)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Uncalibrated holdout AUC and Brier score per run."""
    h = _holdout(spark, folder).select("run_id", "label", "prob_raw")
    auc = metrics.roc_auc(h, ["run_id"], "label", "prob_raw")
    brier = metrics.brier_score(h, ["run_id"], "label", "prob_raw")
    return join_keys(auc, brier, ["run_id"]).select("run_id", "auc", "brier")


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability curve of calibrated holdout probabilities, ten bins per run."""
    h = _holdout(spark, folder)
    return metrics.calibration_curve(h, ["run_id"], "label", "prob_cal")


def sensitivity_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated holdout sensitivity at 200 thresholds per run."""
    h = _holdout(spark, folder).select("run_id", "label", "prob_cal")
    return metrics.sensitivity_sweep(h, ["run_id"], "label", "prob_cal")


def _thresholds(spark: SparkSession, folder: str) -> DataFrame:
    sweep = sensitivity_sweep(spark, folder)
    return metrics.select_threshold(sweep, ["run_id"])


def select_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the threshold the original code chose and the last passing one."""
    return _thresholds(spark, folder).select("run_id", "first_failing", "last_passing")


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """High or low risk class of each calibrated holdout prediction, at the run's
    last passing threshold."""
    t = _thresholds(spark, folder).select("run_id", "last_passing")
    h = _holdout(spark, folder).select("score_id", "run_id", "prob_cal")
    cls = rules.risk_class(F.col("prob_cal"), F.col("last_passing"))
    return (h.join(t, "run_id", "left")
            .select("score_id", "run_id", cls.alias("risk_class"))
            .withColumn("risk_label", rules.risk_label(F.col("risk_class"))))


def risk_band(spark: SparkSession, folder: str) -> DataFrame:
    """Three-level band of each calibrated holdout probability."""
    h = _holdout(spark, folder)
    return h.select("score_id", rules.risk_band(F.col("prob_cal")).alias("risk_band"))


def care_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up plan attached to each calibrated holdout prediction."""
    return rules.attach_care_plan(risk_band(spark, folder)).select(
        "score_id", "risk_band", "review_months", "urgent_referral", "tumour_board",
        "specialist_follow_up", "n_tests")


def format_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage text and whole 0-100 score of each raw probability."""
    p = F.col("prob_raw")
    return _scores(spark, folder).select(
        "score_id", rules.percent_text(p).alias("pct_text"),
        rules.score_0_100(p).alias("score_0_100"))


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: holdout size, AUC, Brier, chosen threshold and its sensitivity."""
    h = _holdout(spark, folder).select("run_id", "label", "prob_raw", "prob_cal")
    auc = metrics.roc_auc(h, ["run_id"], "label", "prob_raw")
    brier = metrics.brier_score(h, ["run_id"], "label", "prob_raw")
    t = metrics.select_threshold(metrics.sensitivity_sweep(h, ["run_id"], "label", "prob_cal"),
                                 ["run_id"])
    return (auc.join(brier, "run_id").join(t, "run_id")
            .select("run_id", F.col("n").alias("n_test"), "n_pos",
                    F.col("auc").alias("test_auc"), F.col("brier").alias("test_brier"),
                    F.col("last_passing").alias("threshold"),
                    F.col("sensitivity_at_last_passing").alias("sensitivity")))


def _best_rounds(rounds: DataFrame) -> DataFrame:
    """Per fold, the iteration with the lowest loss, the earliest on ties."""
    keys = ["run_id", "repeat_no", "fold"]
    return rounds.groupBy(*keys).agg(
        F.min(F.struct("val_logloss", "iteration"))["iteration"].alias("best_round"))


def cv_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: fold count, mean and population spread of fold AUC, mean fold
    Brier, and the final tree count floor(mean best round), at least 1."""
    v = (_scores(spark, folder).where(F.col("split") == "validation")
         .select("run_id", "repeat_no", "fold", "label", "prob_raw"))
    folds = ["run_id", "repeat_no", "fold"]
    fold_auc = metrics.roc_auc(v, folds, "label", "prob_raw")
    fold_brier = metrics.brier_score(v, folds, "label", "prob_raw")
    per_fold = join_keys(fold_auc, fold_brier, folds)
    summary = per_fold.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("auc").alias("auc_mean"),
        F.stddev_pop("auc").alias("auc_std"),
        F.avg("brier").alias("brier_mean"))
    trees = (_best_rounds(read_table(spark, folder, "boost_rounds"))
             .groupBy("run_id")
             .agg(F.greatest(F.floor(F.avg("best_round")), F.lit(1)).cast("int").alias("n_trees")))
    return join_keys(summary, trees, ["run_id"], "full").select(
        "run_id", F.coalesce("n_folds", F.lit(0)).cast("long").alias("n_folds"),
        "auc_mean", "auc_std", "brier_mean", "n_trees")


def auc_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout AUC per run and hospital; each registry record counts once."""
    cases = read_table(spark, folder, "case_records").select("record_id", "centro").distinct()
    h = _holdout(spark, folder).select("run_id", "record_id", "label", "prob_raw")
    joined = h.join(cases, "record_id", "inner")
    auc = metrics.roc_auc(joined, ["run_id", "centro"], "label", "prob_raw")
    return auc.select("run_id", "centro", (F.col("n_pos") + F.col("n_neg")).alias("n"),
                      "n_pos", "auc")


def early_stopping_from(rounds: DataFrame, patience: int = presets.PATIENCE) -> DataFrame:
    """Patience rule over logged loss curves, rows taken by iteration.

    A round improves when its loss is strictly below every earlier one; training
    stops at the first round at least ``patience`` rounds after the last
    improvement. Each window holds one fold's curve, which the round limit bounds.
    """
    keys = ["run_id", "repeat_no", "fold"]
    w = Window.partitionBy(*keys).orderBy("iteration")
    prior_min = F.min("val_logloss").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = rounds.select(*keys, "iteration", "val_logloss",
                           (prior_min.isNull() | (F.col("val_logloss") < prior_min))
                           .alias("improves"))
    last_imp = F.max(F.when(F.col("improves"), F.col("iteration"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    marked = marked.withColumn("last_improving", last_imp)
    stops = marked.withColumn(
        "stop", F.when(F.col("iteration") - F.col("last_improving") >= patience,
                       F.col("iteration")))
    per_fold = stops.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.min("stop").alias("stop_iteration"))
    best = (join_keys(stops, per_fold, keys)
            .where(F.col("improves") & (F.col("stop_iteration").isNull()
                                        | (F.col("iteration") <= F.col("stop_iteration"))))
            .groupBy(*keys)
            .agg(F.max(F.struct("iteration", "val_logloss")).alias("b")))
    return join_keys(per_fold, best, keys, "left").select(
        *keys, "n_rounds", F.col("b.iteration").cast("int").alias("best_iteration"),
        F.col("b.val_logloss").alias("best_logloss"),
        F.col("stop_iteration").cast("int").alias("stop_iteration"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged fold: rounds, best round and its loss, and where patience stopped."""
    return early_stopping_from(read_table(spark, folder, "boost_rounds"))


def fold_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and round: folds logged, mean and minimum validation log-loss."""
    r = read_table(spark, folder, "boost_rounds")
    return r.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("val_logloss").alias("mean_logloss"),
        F.min("val_logloss").alias("min_logloss"))


def isotonic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the isotonic map from raw score to event rate on the validation
    rows of the first repeat."""
    v = _scores(spark, folder).where((F.col("split") == "validation") & (F.col("repeat_no") == 0))
    return fit_isotonic(v, ["run_id"], "prob_raw", "label")


def _fold_calibrated(scores: DataFrame) -> DataFrame:
    """Scores with ``calibrated``, the mean of the isotonic maps that the run's validation
    folds of the first repeat give; null where a run has none."""
    v = scores.where((F.col("split") == "validation") & (F.col("repeat_no") == 0))
    curves = (isotonic_curves(v, ["run_id", "fold"], "prob_raw", "label").groupBy("run_id")
              .agg(F.sort_array(F.collect_list(F.struct("fold", "curve"))).alias("curves")))
    total = F.aggregate("curves", F.lit(0.0),
                        lambda s, c: s + curve_value(F.col("prob_raw"), c["curve"]))
    return (scores.join(curves, "run_id", "left")
            .withColumn("calibrated", total / F.size("curves")).drop("curves"))


def calibrated_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Per holdout prediction, the mean of the five fold calibrators of its run."""
    return (_fold_calibrated(_scores(spark, folder)).where(F.col("split") == "holdout")
            .select("score_id", "run_id", "calibrated"))


def threshold_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and validation fold, the decision threshold that the fold alone would give,
    next to that of the holdout and the chosen one."""
    folds = ["run_id", "repeat_no", "fold"]
    scores = _fold_calibrated(_scores(spark, folder)).select(
        "split", *folds, "label", F.round("calibrated", 6).alias("calibrated"))
    validation = scores.where((F.col("split") == "validation") & F.col("repeat_no").isNotNull()
                              & F.col("fold").isNotNull())
    holdout = scores.where(F.col("split") == "holdout")

    def threshold(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        sweep = metrics.sensitivity_sweep(rows, by, "label", "calibrated")
        return metrics.select_threshold(sweep, by).select(*by, F.col("last_passing").alias(name))

    sizes = validation.groupBy(*folds).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("n_pos"),
        F.max(F.col("calibrated").isNotNull()).alias("has_map"))
    chosen = _thresholds(spark, folder).select("run_id", F.col("last_passing")
                                               .alias("chosen_threshold"))
    known = lambda name: F.when(F.col("has_map"), F.col(name)).alias(name)
    return (sizes.join(threshold(validation, folds, "fold_threshold"), folds, "left")
            .join(threshold(holdout, ["run_id"], "holdout_threshold"), "run_id", "left")
            .join(chosen, "run_id", "left")
            .select(*folds, "n_pos", known("fold_threshold"), known("holdout_threshold"),
                    "chosen_threshold"))


def training_time_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per cross-validation fold, wall time, fitted trees and the time of a full round budget."""
    keys = ["run_id", "repeat_no", "fold"]
    fits = read_table(spark, folder, "fold_fits").dropDuplicates(keys)
    trees = (read_table(spark, folder, "boost_rounds").groupBy(*keys)
             .agg((F.max("iteration") + 1).cast("int").alias("n_trees")))
    wall = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    return (fits.withColumn("wall_seconds", wall).join(trees, keys, "full")
            .withColumn("seconds_per_tree", F.col("wall_seconds") / F.col("n_trees"))
            .select(*keys, "n_train", "n_trees", "wall_seconds", "seconds_per_tree",
                    (presets.MAX_ROUNDS * F.col("seconds_per_tree")).alias("full_budget_seconds")))
