"""Registry reports against reference SQL, and the approximate sketches
against exact answers."""

import pytest

from cohort_risk.plans import registry, registry_sql
from tests.conftest import assert_same, duck

CASES = [
    ("centre_cohort_profile", registry_sql.CENTRE_COHORT_PROFILE_SQL),
    ("duplicate_submission_report", registry_sql.DUPLICATE_SUBMISSION_REPORT_SQL),
    ("label_filter", registry_sql.LABEL_FILTER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(registry, name)(spark, path), duck(path, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_keeps_latest_submission(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = registry.ingest_case_records(spark, path).select(
        "participant_key", "record_id", "n_submissions", "recidiva")
    want = duck(path, "SELECT participant_key, record_id, n_submissions, recidiva FROM ("
                + registry_sql.INGEST_CASE_RECORDS_SQL + ")")
    assert_same(got, want)


def test_ingest_rerun_gives_same_table(spark, sf001):
    first = registry.ingest_case_records(spark, sf001)
    second = registry.ingest_case_records(spark, sf001)
    assert sorted(first.collect()) == sorted(second.collect())


def test_distinct_participants_close_to_exact(spark, sf001):
    exact = dict(duck(sf001, "SELECT centro, count(DISTINCT upper(trim(codigo_participante))) "
                             "FROM case_records GROUP BY centro"))
    for r in registry.approx_distinct_participants(spark, sf001).collect():
        assert abs(r["n_approx"] - exact[r["centro"]]) <= max(2, 0.05 * exact[r["centro"]])


def test_marker_quantiles_within_rank_error(spark, sf001):
    values = {}
    for centro, x in duck(sf001, "SELECT centro, valor_de_ca125 FROM case_records "
                                 "WHERE valor_de_ca125 >= 0 AND NOT isnan(valor_de_ca125)"):
        values.setdefault(centro, []).append(x)
    for r in registry.approx_marker_quantiles(spark, sf001).collect():
        xs = sorted(values[r["centro"]])
        assert r["n"] == len(xs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in xs if x < got)
            at_or_below = sum(1 for x in xs if x <= got)
            err = 1 + len(xs) / 1000
            assert got in xs
            assert below - err <= q * len(xs) <= at_or_below + err


def test_cohort_profile_reads_only_needed_columns(spark, sf001):
    # The free-text columns are long; a report that does not use them must not scan them.
    plan = registry.centre_cohort_profile(spark, sf001)._jdf.queryExecution().executedPlan()
    schemas = [line for line in plan.toString().splitlines() if "ReadSchema" in line]
    assert schemas and not any("comentarios" in line for line in schemas)


def test_rows_without_hospital_or_participant_are_a_group(spark, tmp_path):
    """Made-up submissions: one copied row, one participant sent twice, both without hospital."""
    rows = [(1, None, "a", 1), (1, None, "a", 1), (2, None, "a", 2), (3, "C01", None, 3), (4, "C01", None, 3)]
    (spark.createDataFrame(rows, "record_id long, centro string, codigo_participante string, day int")
     .selectExpr("record_id", "centro", "codigo_participante", "timestamp_seconds(day) AS registered_at")
     .write.parquet(f"{tmp_path}/case_records.parquet"))
    found = {r.centro: tuple(r)[1:] for r in registry.duplicate_submission_report(spark, str(tmp_path)).collect()}
    assert found == {None: (3, 1, 1, 0), "C01": (2, 0, 1, 1)}
