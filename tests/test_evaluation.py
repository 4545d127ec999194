"""Evaluation reports against reference SQL over the model-score logs."""

import pytest

from cohort_risk.plans import evaluation, evaluation_sql
from tests.conftest import assert_same, duck

CASES = [
    ("roc_auc", evaluation_sql.ROC_AUC_SQL),
    ("brier_score", evaluation_sql.BRIER_SCORE_SQL),
    ("log_loss", evaluation_sql.LOG_LOSS_SQL),
    ("holdout_metrics", evaluation_sql.HOLDOUT_METRICS_SQL),
    ("calibration_curve", evaluation_sql.CALIBRATION_CURVE_SQL),
    ("sensitivity_sweep", evaluation_sql.SENSITIVITY_SWEEP_SQL),
    ("select_threshold", evaluation_sql.SELECT_THRESHOLD_SQL),
    ("classify", evaluation_sql.CLASSIFY_SQL),
    ("risk_band", evaluation_sql.RISK_BAND_SQL),
    ("care_plan", evaluation_sql.CARE_PLAN_SQL),
    ("format_risk", evaluation_sql.FORMAT_RISK_SQL),
    ("model_report", evaluation_sql.MODEL_REPORT_SQL),
    ("cv_report", evaluation_sql.CV_REPORT_SQL),
    ("auc_by_centre", evaluation_sql.AUC_BY_CENTRE_SQL),
    ("early_stopping", evaluation_sql.EARLY_STOPPING_SQL),
    ("fold_loss_curve", evaluation_sql.FOLD_LOSS_CURVE_SQL),
    ("isotonic_fit", evaluation_sql.ISOTONIC_FIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(evaluation, name)(spark, path), duck(path, sql))
