"""The versioned case history against reference SQL, and in another order of deliveries."""

import datetime
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from cohort_risk.plans import case_history, registry_sql
from cohort_risk.sources.tables import read_table
from tests.conftest import assert_same, duck


def test_history_of_the_exports(spark, odd, sf001):
    versions = case_history.versions(read_table(spark, odd, "registry_exports"))
    assert_same(versions, duck(odd, registry_sql.VERSIONED_CASE_HISTORY_SQL))
    assert_same(case_history.versioned_case_history(spark, sf001),
                duck(sf001, registry_sql.VERSIONED_CASE_HISTORY_SQL))


def test_late_deliveries_correct_what_was_written(spark):
    """Deliveries are made up: record 1 changes, 2 pauses, and a late delivery corrects March."""
    day = lambda m: datetime.date(2020, m, 1)
    at = lambda m: datetime.datetime(2021, m, 1)
    rows = {
        "january": [(9, day(1), at(1), 1, 50.0), (9, day(1), at(1), 2, 60.0)],
        "march": [(9, day(3), at(3), 1, 50.0), (9, day(3), at(3), 3, 70.0)],
        "march again": [(9, day(3), at(9), 1, 51.0), (9, day(3), at(9), 1, 51.0)],
        "february": [(9, day(2), at(5), 1, 50.0), (9, day(2), at(5), 2, 60.0)],
        "april": [(9, day(4), at(4), 1, 51.0), (9, day(4), at(4), 2, 60.0)],
    }
    want = {(1, day(1), day(3), 50.0), (1, day(3), None, 51.0), (2, day(1), day(3), 60.0),
            (2, day(4), None, 60.0)}
    for order in (list(rows), ["april", "march again", "february", "march", "january", "april"]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name in order:
            delivery = spark.createDataFrame(
                rows[name], "registry_id long, as_of date, delivered_at timestamp, record_id long, "
                            "edad double")
            case_history.take_in(delivery.selectExpr(
                "*", "CAST(NULL AS double) AS tamano_tumoral", "'G1' AS grado", "0 AS recidiva"),
                9, root)
        found = case_history.history(spark, root)
        assert {(r.record_id, r.valid_from, r.valid_to, r.edad) for r in found.collect()} == want
    then = case_history.cohort_as_of(found, datetime.date(2020, 3, 15))
    assert {(r.record_id, r.edad) for r in then.collect()} == {(1, 51.0)}
    assert case_history.cohort_as_of(found, datetime.date(2019, 1, 1)).count() == 0
    assert found.filter(F.col("tamano_tumoral").isNotNull()).count() == 0


def test_registries_keep_apart(spark):
    """Made-up deliveries of two registries, taken in side by side, in a folder each."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    both = spark.sql("""SELECT r AS registry_id, DATE'2020-01-01' AS as_of, TIMESTAMP'2020-02-01' AS delivered_at,
        1L AS record_id, 50D + r AS edad, 1D AS tamano_tumoral, 'G1' AS grado, 0 AS recidiva
        FROM VALUES (1L), (2L) AS t(r)""")
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda r: case_history.take_in(both.filter(F.col("registry_id") == r), r, root), (1, 2)))
    assert {(r.registry_id, r.edad) for r in case_history.history(spark, root).collect()} == {(1, 51.0), (2, 52.0)}
    assert spark.read.parquet(f"{root}/deliveries/registry=1").count() == 1
