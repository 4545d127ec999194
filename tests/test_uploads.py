"""Upload parsing, numbering, risk factors and quarantine against reference SQL."""

import pytest

from cohort_risk.plans import uploads, uploads_sql
from tests.conftest import assert_same, duck

CASES = [
    ("parse_score_upload", uploads_sql.PARSE_SCORE_UPLOAD_SQL),
    ("numbered_records", uploads_sql.NUMBERED_RECORDS_SQL),
    ("modifiable_factors", uploads_sql.MODIFIABLE_FACTORS_SQL),
    ("upload_quarantine", uploads_sql.UPLOAD_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(uploads, name)(spark, path), duck(path, sql))


def test_numbering_survives_repartition(spark, sf001):
    from pyspark.sql import functions as F
    got = uploads.numbered_records(spark, sf001)
    per_batch = got.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.max("record_no").alias("top"),
                                            F.sum(F.col("is_first").cast("int")).alias("firsts"))
    assert per_batch.where((F.col("n") != F.col("top")) | (F.col("firsts") != 1)).count() == 0
