"""From hospitals' CSV files to a report for each patient.

The stored ensemble is calibrated without new training: five classifiers, each without a fifth
of its trees, get an isotonic map from a fold of the registry each. They are saved as a bundle
with the full ensemble, which explains the risk, and the files are scored with the bundle as
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import metrics, rules
from cohort_risk.operators.calibration import isotonic_fit
from cohort_risk.operators.clustering import ClusterStage
from cohort_risk.operators.encoding import Vocabulary
from cohort_risk.operators.features import feature_columns
from cohort_risk.operators.trees import TreeEnsemble, scores_of
from cohort_risk.plans.preparation import ordered_kfold_of, training_rows
from cohort_risk.plans.stored_model import load_stored_model
from cohort_risk.plans.training import (SCORE_PLACES, Bundle, load_bundle, mean_calibrated, save_bundle,
                                        score_with_bundle)
from cohort_risk.session import run_path
from cohort_risk.sources.csv_files import import_csv_files
from cohort_risk.sources.tables import read_table

RECORD_KEYS = ["file_id", "record_no"]
FLAGS = ["obesity", "diabetes", "hypertension"]


def without_each_part(ensemble: TreeEnsemble, parts: int) -> list[TreeEnsemble]:
    """``parts`` classifiers; the k-th lacks the trees whose number leaves k when divided."""
    return [TreeEnsemble(trees={t: tree for t, tree in ensemble.trees.items() if t % parts != k},
                         features=list(ensemble.features)) for k in range(parts)]


def calibrated_bundle(records: DataFrame, ensemble: TreeEnsemble, stage: ClusterStage, path: str,
                      folds: int = presets.CALIBRATION_FOLDS) -> Bundle:
    """A bundle of calibrated classifiers made from one ensemble.

    The records are scored once by all classifiers and kept under ``path`` as narrow rows, on
    which the maps are fitted and the threshold for the target sensitivity is chosen.
    """
    spark = records.sparkSession
    rows = training_rows(records).withColumn("label", F.col(presets.LABEL).cast("int"))
    models = without_each_part(ensemble, folds)
    (scores_of(rows, ["record_id", "label"], feature_columns(rows, ensemble.features, stage), models)
     .write.parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")
    held_out = ordered_kfold_of(scored, k=folds).select(
        "fold", "label", F.round(F.element_at("scores", F.col("fold") + 1), SCORE_PLACES).alias("score"))
    isotonic_fit(held_out, ["fold"], "score", "label").write.parquet(f"{path}/knots")
    knots = spark.read.parquet(f"{path}/knots")
    mapped = scored.select("label", F.lit(0).alias("model"), F.round(
        mean_calibrated(F.col("scores"), folds, knots), SCORE_PLACES).alias("calibrated"))
    chosen = metrics.select_threshold(
        metrics.sensitivity_sweep(mapped, ["model"], "label", "calibrated"), ["model"],
        presets.SENSITIVITY_TARGET).first()
    return Bundle(features=list(ensemble.features), threshold=(chosen and chosen["last_passing"]) or 0.0,
                  vocabulary=Vocabulary(levels={}), numeric=[], stage=stage, model=ensemble,
                  fold_models=models, knots=knots, dropped=[])


def patient_reports(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """A row for each record of the CSV files under ``files``, with its risk and what follows.

    ``folder`` has the registry and the stored model. Records that can't be read go to a
    quarantine table with file and record number.
    """
    work = run_path(spark, "patient_reports")
    ensemble, stage = load_stored_model(spark, folder)
    made = calibrated_bundle(read_table(spark, folder, "case_records"), ensemble, stage, work)
    bundle = load_bundle(spark, save_bundle(spark, made, f"{work}/bundle"))
    patients = rules.modifiable_factors(import_csv_files(spark, files, f"{work}/records"))
    scored = score_with_bundle(patients, bundle, [*RECORD_KEYS, *FLAGS])
    return rules.attach_care_plan(scored).select(
        *RECORD_KEYS, "risk_prob", "risk_class", "top_factor", "risk_band", "review_months", *FLAGS)
