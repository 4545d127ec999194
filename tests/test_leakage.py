"""How well single columns separate the outcomes, against a plain calculation."""

import datetime
import math

import pytest

from cohort_risk.plans import leakage
from cohort_risk.plans.leakage import separation, short_texts
from cohort_risk.sources.tables import read_table


def _plain(values, labels):
    """Missing gap and distance of one column, from the definitions."""
    held = {y: [v for v, label in zip(values, labels) if label == y
                and v is not None and not (isinstance(v, float) and math.isnan(v))] for y in (0, 1)}
    sizes = {y: labels.count(y) for y in (0, 1)}
    if not all(sizes.values()):
        return None, None
    gap = abs(len(held[1]) / sizes[1] - len(held[0]) / sizes[0])
    if not all(held.values()):
        return gap, None
    share = lambda y, test: sum(map(test, held[y])) / len(held[y])
    seen = set(held[0] + held[1])
    if isinstance(next(iter(seen)), str):
        rare = {v for v in seen if values.count(v) * 100 < len(values)}
        tests = [lambda v, w=w: v == w for w in seen - rare] + [lambda v: v in rare]
        return gap, sum(abs(share(1, t) - share(0, t)) for t in tests) / 2
    return gap, max(abs(share(1, lambda v: v <= w) - share(0, lambda v: v <= w)) for w in seen)


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_registry_columns(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = read_table(spark, folder, "case_records").filter("recidiva IN (0, 1)").distinct()
    found = {r.column_name: r for r in leakage.leakage_audit(spark, folder).collect()}
    assert set(found) == set(rows.columns) - {"recidiva"}
    held = rows.collect()
    labels = [r["recidiva"] for r in held]
    for name, row in found.items():
        gap, distance = _plain([r[name] for r in held], labels)
        assert row.missing_gap == pytest.approx(gap) and row.distance == pytest.approx(distance), name
    assert found["edad"].kept and not found["fecha_recidiva"].kept


def test_long_texts_count_by_their_digest(spark):
    """Made-up comments: missing, empty, at the limit and beyond, some with the same beginning,
    and each row twice."""
    texts = [None, "", "a" * 32, "a" * 33, "á" * 16, "á" * 17, "long comment " * 50 + "1", "long comment " * 50 + "2"]
    held = [(i, texts[i * i % 11 % 8], i % 3 % 2) for i in range(160)]
    rows = short_texts(spark.createDataFrame(held + held, "id long, comment string, y int")).distinct()
    assert rows.selectExpr("max(octet_length(comment))").first()[0] == 32
    found = {r.column_name: r for r in separation(rows, "y").collect()}["comment"]
    gap, distance = _plain([r[1] for r in held], [r[2] for r in held])
    assert found.missing_gap == pytest.approx(gap) and found.distance == pytest.approx(distance)


def test_times_large_numbers_and_a_single_label(spark):
    """2**60 and 2**60 + 1 are the same double."""
    day = datetime.date(2020, 1, 1)
    rows = spark.createDataFrame([(2**60, day, 0), (2**60 + 1, day, 1)], "n long, day date, y int")
    found = {r.column_name: r for r in separation(rows, "y").collect()}
    assert found["n"].distance == 1 and found["day"].distance == 0
    alone = separation(rows.filter("y = 1"), "y").collect()
    assert len(alone) == 2 and all(r.missing_gap is None and r.distance is None for r in alone)


def test_no_column_meets_in_one_task(spark, capsys):
    """Values are not joined by column name, which has few distinct values, also where Spark
    cannot tell that one side is small."""
    rows = spark.range(100).selectExpr("id", "CAST(id AS string) AS t", "CAST(id % 2 AS int) AS y")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        separation(rows, "y").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [column_name" not in capsys.readouterr().out
