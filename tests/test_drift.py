"""Drift of uploads and fold thresholds against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohort_risk import presets
from cohort_risk.plans import drift, uploads
from cohort_risk.sources.tables import read_table


def distance(a: list, b: list) -> float | None:
    if not a or not b:
        return None
    if isinstance(a[0], str):
        p, q = Counter(a), Counter(b)
        return sum(abs(p[v] / len(a) - q[v] / len(b)) for v in {*p, *q}) / 2
    a, b = np.sort(a), np.sort(b)
    at = np.concatenate([a, b])
    return float(np.abs(np.searchsorted(a, at, "right") / len(a)
                        - np.searchsorted(b, at, "right") / len(b)).max())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upload_drift(spark, request, folder):
    folder = request.getfixturevalue(folder)
    train, months = defaultdict(list), defaultdict(list)
    features = [*presets.UPLOAD_MEASURES, *presets.CATEGORY_COLUMNS]
    known = lambda x: x is not None and not (isinstance(x, float) and (math.isnan(x) or x == -1))
    records = read_table(spark, folder, "case_records").filter("recidiva IN (0, 1)").distinct()
    for r in records.collect():
        for c in features:
            train[c].append(r[c])
    lines = read_table(spark, folder, "score_uploads").distinct()
    for r in uploads.parse_upload(lines).collect():
        for c in features:
            value = r[c]
            if isinstance(value, str) and value.strip(" ").lower() in ("", *presets.MISSING_TOKENS):
                value = None
            months[r.uploaded_at.strftime("%Y-%m-01"), c].append(value)
    rows = drift.upload_drift(spark, folder).collect()
    assert {(str(r.month), r.feature) for r in rows} == set(months) and len(rows) == len(months)
    for r in rows:
        up, own = months[str(r.month), r.feature], train[r.feature]
        held, held_own = ([x for x in side if known(x)] for side in (up, own))
        assert r.n_lines == len(up)
        assert r.missing_upload == pytest.approx(1 - len(held) / len(up))
        assert r.missing_train == pytest.approx(1 - len(held_own) / len(own))
        assert r.distance == pytest.approx(distance(held, held_own))
