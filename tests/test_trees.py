"""Tree scoring and attributions on a small hand-built ensemble, checked
against a plain walk and brute-force Shapley values."""

import itertools
import math

import numpy as np
import pytest

from cohort_risk.operators import trees
from cohort_risk.operators.trees import TreeEnsemble

FEATURES = ["a", "b", "c"]

# Two depth-2 trees; a row goes left when its value is strictly below the threshold.
NODES = [
    # tree, node, feature, threshold, left, right, value, cover
    (0, 0, "a", 0.5, 1, 2, None, 10.0),
    (0, 1, "b", 1.0, 3, 4, None, 6.0),
    (0, 2, None, None, None, None, 0.7, 4.0),
    (0, 3, None, None, None, None, -0.4, 2.0),
    (0, 4, None, None, None, None, 0.1, 4.0),
    (1, 0, "c", 2.0, 1, 2, None, 10.0),
    (1, 1, None, None, None, None, -0.2, 7.0),
    (1, 2, "a", 1.5, 3, 4, None, 3.0),
    (1, 3, None, None, None, None, 0.3, 1.0),
    (1, 4, None, None, None, None, 0.9, 2.0),
]
ROWS = [(1, 0.0, 0.0, 0.0), (2, 1.0, 2.0, 3.0), (3, 2.0, 0.5, 2.0), (4, 0.5, 1.0, 1.99)]


def _ensemble():
    keys = ["tree", "node", "feature", "threshold", "left_node", "right_node", "value", "cover"]
    return TreeEnsemble.from_rows([dict(zip(keys, n)) for n in NODES])


def _tree(t):
    return {n[1]: n for n in NODES if n[0] == t}


def _expect(tree, node, x, known):
    """Cover-weighted expectation of a tree given the features in ``known``."""
    _, _, feat, thr, left, right, value, cover = tree[node]
    if feat is None:
        return value
    if feat in known:
        return _expect(tree, left if x[feat] < thr else right, x, known)
    return sum(tree[c][7] / cover * _expect(tree, c, x, known) for c in (left, right))


def _margin(x):
    return sum(_expect(_tree(t), 0, x, set(FEATURES)) for t in (0, 1))


def _shapley(x):
    n = len(FEATURES)
    out = {}
    for f in FEATURES:
        others = [g for g in FEATURES if g != f]
        total = 0.0
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                v = lambda known: sum(_expect(_tree(t), 0, x, known) for t in (0, 1))
                total += w * (v(set(s) | {f}) - v(set(s)))
        out[f] = total
    return out


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id INT, a DOUBLE, b DOUBLE, c DOUBLE")


def test_margin_matches_plain_walk(spark, rows):
    from pyspark.sql import functions as F
    ens = _ensemble()
    got = {r["id"]: r["margin"] for r in
           ens.with_margin(rows, {f: F.col(f) for f in ens.features}).collect()}
    for i, a, b, c in ROWS:
        assert got[i] == pytest.approx(_margin({"a": a, "b": b, "c": c}))


def test_attributions_are_shapley_values(spark, rows):
    from pyspark.sql import functions as F
    ens = _ensemble()
    out = ens.shap_frame(rows, ["id"], {f: F.col(f) for f in ens.features}).collect()
    base = ens.expected_value()
    for r in out:
        x = dict(zip(FEATURES, ROWS[r["id"] - 1][1:]))
        want = _shapley(x)
        got = dict(zip(ens.features, r["attributions"]))
        for f in FEATURES:
            assert got[f] == pytest.approx(want[f], abs=1e-9)
        assert base + sum(got.values()) == pytest.approx(_margin(x))


def test_tabulated_attributions_are_those_of_the_leaves(monkeypatch):
    """Small trees are looked up in a table, larger ones are explained leaf by leaf."""
    x = np.array([*[r[1:] for r in ROWS], (math.nan, 1.0, 5.0), (0.5, math.nan, math.nan)])
    tabulated = trees._ShapKernel(_ensemble())
    monkeypatch.setattr(trees, "MAX_CELLS", 0)
    by_leaf = trees._ShapKernel(_ensemble())
    assert len(tabulated.tables) == 2 and not by_leaf.tables
    assert tabulated.attributions(x, 4) == pytest.approx(by_leaf.attributions(x, 4))


def test_models_that_share_trees_walk_them_once(monkeypatch):
    """Each model has the margin of its own trees, by table and by walk."""
    both = _ensemble()
    models = [TreeEnsemble({t: both.trees[t] for t in own}, both.features) for own in ([0, 1], [0], [1])]
    x = np.array([*[r[1:] for r in ROWS], (math.nan, 1.0, 5.0), (0.5, math.nan, math.nan)])
    want = np.array([trees.walk_margin(m.node_arrays(), x) for m in models]).T
    shared = trees._Margins(models)
    assert len(shared.trees) == 2
    assert shared.of(x, 4) == pytest.approx(want)
    monkeypatch.setattr(trees, "MAX_CELLS", 0)
    assert trees._Margins(models).of(x, 4) == pytest.approx(want)
