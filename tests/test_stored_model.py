"""Scoring with the stored ensemble and cluster stage, checked against a plain
Python walk of the node table over the same rows."""

import math
import re

import pytest

from cohort_risk.plans import stored_model
from tests.conftest import duck

MISSING = {"", "na", "n/a", "nan", "null", "-"}
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _model(folder):
    trees = {}
    for t, n, f, thr, left, right, v in duck(
            folder, "SELECT tree, node, feature, threshold, left_node, right_node, value "
                    "FROM tree_nodes"):
        trees.setdefault(t, {})[n] = (f, thr, left, right, v)
    stage = duck(folder, "SELECT variable, impute_mean, scale_mean, scale_std, center_0, "
                         "center_1 FROM cluster_model ORDER BY position")
    return trees, stage


def _is_missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _cluster(row, stage):
    z = []
    for var, mean, mu, sd, _, _ in stage:
        x = row.get(var)
        x = mean if _is_missing(x) or x == -1 else x
        z.append((x - mu) / sd)
    d = [math.sqrt(sum((a - s[4 + k]) ** 2 for a, s in zip(z, stage))) for k in (0, 1)]
    return {"cluster_group": 0 if d[0] <= d[1] else 1, "dist_cluster_0": d[0],
            "dist_cluster_1": d[1]}


def _feature(row, name, text_cols):
    if name in row and name not in text_cols:
        v = row[name]
        return -1.0 if _is_missing(v) else float(v)
    for c in text_cols:
        if name.startswith(c + "_"):
            return 1.0 if row.get(c) == name[len(c) + 1:] else 0.0
    return -1.0


def _margin(row, trees, stage, text_cols):
    row = {**row, **_cluster(row, stage)}
    total = 0.0
    for nodes in trees.values():
        f, thr, left, right, v = nodes[0]
        while f is not None:
            f, thr, left, right, v = nodes[left if _feature(row, f, text_cols) < thr else right]
        total += v
    return total


TEXT = ("histologia", "grado", "diabetis", "hipertensio")


@pytest.mark.parametrize("folder", ["sf001"])
def test_predict_proba_matches_plain_walk(spark, request, folder):
    path = request.getfixturevalue(folder)
    trees, stage = _model(path)
    con_rows = duck(path, "SELECT * FROM case_records")
    names = [r[0] for r in duck(path, "SELECT column_name FROM (DESCRIBE case_records)")]
    want = {}
    for r in con_rows:
        row = dict(zip(names, r))
        want[row["record_id"]] = _margin(row, trees, stage, TEXT)
    got = stored_model.predict_proba(spark, path).collect()
    assert len(got) == len(con_rows)
    for r in got:
        assert r["margin"] == pytest.approx(want[r["record_id"]], abs=1e-9)
        assert r["prob"] == pytest.approx(1 / (1 + math.exp(-r["margin"])))


def _parse(v):
    if v is None or v.strip().lower() in MISSING:
        return None
    return float(v.strip()) if DECIMAL.match(v.strip()) else None


@pytest.mark.parametrize("folder", ["sf001"])
def test_upload_scores_match_plain_walk(spark, request, folder):
    path = request.getfixturevalue(folder)
    trees, stage = _model(path)
    names = [r[0] for r in duck(path, "SELECT column_name FROM (DESCRIBE score_uploads)")]
    measures = {"edad", "imc", "valor_de_ca125", "tiempo_qx", "perdida_hem_cc",
                "tamano_tumoral", "n_total_ganCent"}
    want = {}
    for r in duck(path, "SELECT * FROM score_uploads"):
        row = dict(zip(names, r))
        row.update({m: _parse(row[m]) for m in measures if m in row})
        m = _margin(row, trees, stage, TEXT)
        p = 1 / (1 + math.exp(-m))
        band = "high" if p >= 0.6 else "intermediate" if p >= 0.4 else "low"
        want[(row["batch_id"], row["line_no"])] = (m, int(p >= 0.5), band,
                                                   _cluster(row, stage)["cluster_group"])
    got = stored_model.score_with_fixed_model(spark, path).collect()
    for r in got:
        m, cls, band, group = want[(r["batch_id"], r["line_no"])]
        assert r["margin"] == pytest.approx(m, abs=1e-9)
        assert (r["risk_class"], r["risk_band"], r["cluster_group"]) == (cls, band, group)


def test_malformed_node_table_is_rejected(spark, odd):
    # The odd-row node table holds splits without thresholds or children and
    # leaves without values; scoring must refuse it rather than guess.
    with pytest.raises(ValueError, match="malformed tree nodes"):
        stored_model.predict_proba(spark, odd)


def test_node_table_validation_on_small_cases():
    from cohort_risk.operators.trees import TreeEnsemble
    keys = ["tree", "node", "feature", "threshold", "left_node", "right_node", "value", "cover"]
    good = [(0, 0, "a", 1.0, 1, 2, None, 2.0), (0, 1, None, None, None, None, 0.5, 1.0),
            (0, 2, None, None, None, None, -0.5, 1.0)]
    TreeEnsemble.from_rows([dict(zip(keys, r)) for r in good])
    for bad in ([good[0], good[1]],
                [(0, 0, "a", None, 1, 2, None, 2.0), good[1], good[2]],
                [good[0], good[1], (0, 2, None, None, None, None, None, 1.0)],
                [(0, 0, None, 1.0, 1, 2, None, 2.0), good[1], good[2]]):
        with pytest.raises(ValueError):
            TreeEnsemble.from_rows([dict(zip(keys, r)) for r in bad])


def test_attributions_remove_copies_without_a_sort(spark, sf001):
    """The rows are grouped as numbers; texts would have to be sorted first."""
    plan = stored_model.shap_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
