"""Recurrence over time in the model's risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import rules
from cohort_risk.sources.tables import read_table

RECURRENCE_FREE_SURVIVAL_SQL = """
WITH patients AS (
    SELECT run_id, dias_libre AS day, label,
           CASE WHEN prob_cal >= 0.6 THEN 'high' WHEN prob_cal >= 0.4 THEN 'intermediate'
                ELSE 'low' END AS risk_band
    FROM model_scores
    JOIN (SELECT DISTINCT record_id, dias_libre FROM case_records) USING (record_id)
    WHERE split = 'holdout' AND prob_cal IS NOT NULL AND NOT isnan(prob_cal) AND dias_libre >= 0
), days AS (
    SELECT p.run_id, p.risk_band, p.day, count(*) AS n_recurred,
           (SELECT count(*) FROM patients q
            WHERE q.run_id = p.run_id AND q.risk_band = p.risk_band AND q.day >= p.day) AS n_at_risk
    FROM patients p WHERE label = 1 GROUP BY ALL
)
SELECT run_id, risk_band, day, n_at_risk, n_recurred,
       product(1 - n_recurred / n_at_risk) OVER (PARTITION BY run_id, risk_band ORDER BY day) AS survival
FROM days
"""


def kaplan_meier(patients: DataFrame, by: list[str], day: str, event: str) -> DataFrame:
    """Per group and day with an event: patients at risk, events, and the share still free of one.

    ``day`` is the day of the event where ``event`` is 1, else the last day observed. Patients
    are counted per day first, so the windows hold one row for each day, not for each patient.
    """
    days = patients.groupBy(*by, F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(event) == 1, 1)).alias("n_recurred"))
    later = Window.partitionBy(*by).orderBy(F.col("day").desc())
    earlier = Window.partitionBy(*by).orderBy("day")
    return (days.withColumn("n_at_risk", F.sum("n").over(later)).filter("n_recurred > 0")
            .select(*by, "day", "n_at_risk", "n_recurred",
                    F.product(1 - F.col("n_recurred") / F.col("n_at_risk")).over(earlier)
                    .alias("survival")))


def recurrence_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and risk band, the share of holdout patients without recurrence after each day with one.

    Patients without a calibrated probability or a number of days observed are left out.
    """
    scores = (read_table(spark, folder, "model_scores")
              .filter("split = 'holdout' AND prob_cal IS NOT NULL AND NOT isnan(prob_cal)")
              .select("run_id", "record_id", "label", rules.risk_band(F.col("prob_cal")).alias("risk_band")))
    days = (read_table(spark, folder, "case_records").filter("dias_libre >= 0")
            .select(presets.ID_COLUMN, "dias_libre").distinct())
    return kaplan_meier(scores.join(days, presets.ID_COLUMN), ["run_id", "risk_band"], "dias_libre", "label")
