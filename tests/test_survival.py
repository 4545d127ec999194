"""Recurrence-free survival against SQL and a case worked out by hand."""

import pytest

from cohort_risk.plans import survival
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("table", ["odd", "sf001", "sf01"])
def test_survival_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(survival.recurrence_free_survival(spark, folder),
                duck(folder, survival.RECURRENCE_FREE_SURVIVAL_SQL))


def test_survival_by_hand(spark):
    """Four patients: events on days 2 and 5, one leaves on day 2, the last has the event alone."""
    rows = spark.createDataFrame([("a", 2, 1), ("a", 2, 0), ("a", 5, 1), ("a", 9, 1), ("b", 3, 0)],
                                 "band string, days int, event int")
    found = survival.kaplan_meier(rows, ["band"], "days", "event").orderBy("day").collect()
    assert [(r.day, r.n_at_risk, r.n_recurred) for r in found] == [(2, 4, 1), (5, 2, 1), (9, 1, 1)]
    assert [r.survival for r in found] == pytest.approx([0.75, 0.375, 0])
