"""Reports for uploaded patients against a plain calculation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cohort_risk.plans import patient_reports as reports
from cohort_risk.sources.tables import read_table

# Made-up patients; the second record of the first file has a field too many.
FILES = {1: "edad,imc,grado,diabetis\n70,31.5,G3,Si\n71,20,G1,no,extra\n48,,G1,\n",
         2: "imc,edad,hipertensio\nNA,66,si\n"}


def isotonic(scores, labels):
    """Distinct scores and the least-squares non-decreasing fit, by the max-min formula."""
    at, place = np.unique(scores, return_inverse=True)
    n, hits = np.bincount(place), np.bincount(place, labels)
    total, sums = np.cumsum([0, *n]), np.cumsum([0, *hits])
    fitted = [max(min((sums[b] - sums[a]) / (total[b] - total[a]) for b in range(i + 1, len(at) + 1))
                  for a in range(i + 1)) for i in range(len(at))]
    return at, np.array(fitted)


@pytest.fixture(scope="module")
def sample(spark, sf001):
    return read_table(spark, sf001, "case_records").filter("record_id % 4 = 0")


def test_reports_of_files(spark, sf001, tmp_path):
    for file_id, content in FILES.items():
        os.makedirs(f"{tmp_path}/file_id={file_id}")
        (tmp_path / f"file_id={file_id}" / "upload.csv").write_text(content)
    table = reports.patient_reports(spark, sf001, str(tmp_path))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    rows = {(r.file_id, r.record_no): r for r in table.collect()}
    assert set(rows) == {(1, 1), (1, 3), (2, 1)}
    assert [rows[1, 1][f] for f in reports.FLAGS] == [True, True, False]
    assert [rows[2, 1][f] for f in reports.FLAGS] == [False, False, True]
    months = {"high": 3, "intermediate": 6, "low": 12}
    for r in rows.values():
        assert 0 <= r.risk_prob <= 1 and r.review_months == months[r.risk_band]
        assert r.top_factor.endswith((" (+)", " (-)"))
