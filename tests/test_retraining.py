"""Refits with a logged tree count, and when a retrained model is promoted."""

import pytest
from pyspark.sql import functions as F

from cohort_risk.plans import retraining
from cohort_risk.sources.tables import read_table

ROUNDS = "run_id BIGINT, repeat_no INT, fold INT, iteration INT, val_logloss DOUBLE"


@pytest.fixture()
def registry(spark, sf001, tmp_path):
    """The registry with made-up loss curves: the newest run's best rounds are 2 and 5."""
    for table in ("case_records", "tree_nodes", "cluster_model"):
        read_table(spark, sf001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    curves = {(7, 0): 9, (8, 0): 2, (8, 1): 5}
    spark.createDataFrame([(run, 0, fold, i, abs(i - best) + 0.5)
                           for (run, fold), best in curves.items() for i in range(12)],
                          ROUNDS).write.parquet(f"{tmp_path}/boost_rounds.parquet")
    return str(tmp_path)


def test_tree_count_is_that_of_the_newest_run(spark, registry):
    rounds = read_table(spark, registry, "boost_rounds")
    assert retraining.logged_tree_count(rounds) == 3
    assert retraining.logged_tree_count(rounds.limit(0)) == 1


def test_newest_patients(spark):
    rows = spark.createDataFrame([(i, f"2024-01-{1 + i // 3:02d}") for i in range(11)],
                                 "record_id long, registered_at string")
    found = retraining.newest_patients(rows).filter("newest").collect()
    assert {r.record_id for r in found} == {8, 9, 10}


def test_one_label_teaches_nothing(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "case_records").filter("recidiva = 1").withColumn("label", F.lit(1))
    assert retraining.refit(rows, 3, retraining.TrainingConfig(), str(tmp_path)) is None
