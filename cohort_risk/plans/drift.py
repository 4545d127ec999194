"""How far uploaded patients differ from the training cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions.ranking import running_totals
from cohort_risk.operators.prepare import label_filter
from cohort_risk.sources.tables import read_table
from cohort_risk.sources.uploads import is_missing, to_number


def _value_counts(df: DataFrame, by: list[str], numbers: dict[str, Column],
                  texts: dict[str, Column]) -> DataFrame:
    """Rows per group, feature and value; a missing value is null in both value columns."""
    present = lambda x: F.when(~F.isnan(x) & (x != presets.SENTINEL), x)
    cells = [F.struct(F.lit(c).alias("feature"), present(x).alias("number"),
                      F.lit(None).cast("string").alias("text")) for c, x in numbers.items()]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                       x.alias("text")) for c, x in texts.items()]
    return (df.select(*by, F.explode(F.array(*cells)).alias("cell")).select(*by, "cell.*")
            .groupBy(*by, "feature", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def _sizes(counts: DataFrame, by: list[str], side: str) -> DataFrame:
    held = F.col("number").isNotNull() | F.col("text").isNotNull()
    return counts.groupBy(*by).agg(F.sum("n").alias(f"rows_{side}"),
                                   F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0))
                                   .alias(f"held_{side}"))


def drift(uploads: DataFrame, training: DataFrame) -> DataFrame:
    """Per month and feature, the distance between uploaded and training values.

    For measures it is the largest gap between the two cumulative distributions, for text
    half the summed difference of shares. A feature without values on a side has none.
    """
    months = ["month", "feature"]
    up, train = uploads.checkpoint(), training.checkpoint()
    sizes = (_sizes(up, months, "upload").join(_sizes(train, ["feature"], "train"), "feature", "left")
             .checkpoint())
    share = lambda n, side: F.col(n) / F.col(f"held_{side}")

    # A gap between the distributions is widest at an uploaded value or just below it.
    cells = train.filter("number IS NOT NULL").select("feature", "number", F.col("n").alias("n_train"))
    marks = up.filter("number IS NOT NULL").select("feature", "number", F.lit(0).alias("n_train"))
    below_train = running_totals(
        cells.unionByName(marks).groupBy("feature", "number").agg(F.sum("n_train").alias("n_train")),
        ["feature"], ["number"], ["n_train"], prefix="below_")
    below = running_totals(up.filter("number IS NOT NULL").drop("text"), months, ["number"], ["n"],
                           prefix="below_")
    gap = F.greatest(
        F.abs(share("below_n", "upload") - share("below_n_train", "train")),
        F.abs((F.col("below_n") + F.col("n")) / F.col("held_upload")
              - (F.col("below_n_train") + F.col("n_train")) / F.col("held_train")))
    measures = (below.join(below_train, ["feature", "number"]).join(sizes, months)
                .groupBy(*months).agg(F.max(gap).alias("distance")))

    known = train.filter("text IS NOT NULL").select("feature", "text", F.col("n").alias("n_train"))
    p, q = share("n", "upload"), F.coalesce(F.col("n_train"), F.lit(0)) / F.col("held_train")
    texts = (up.filter("text IS NOT NULL").drop("number").join(known, ["feature", "text"], "left")
             .join(sizes, months).groupBy(*months)
             .agg(((F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2).alias("distance")))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("distance")))
    return (sizes.join(measures.unionByName(texts), months, "left")
            .select(*months, F.col("rows_upload").alias("n_lines"),
                    (1 - F.col("held_upload") / F.col("rows_upload")).alias("missing_upload"),
                    (1 - F.col("held_train") / F.col("rows_train")).alias("missing_train"),
                    F.when((F.col("held_upload") > 0) & (F.col("held_train") > 0), bounded)
                    .alias("distance")))


def upload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of upload (UTC) and feature, how far the lines are from the training rows."""
    lines = read_table(spark, folder, "score_uploads").distinct()
    utc = F.to_utc_timestamp("uploaded_at", F.current_timezone())
    lines = lines.withColumn("month", F.trunc(utc, "month"))
    text = lambda c: F.when(~is_missing(F.col(c)), F.col(c))
    uploads = _value_counts(lines, ["month"],
                            {c: to_number(F.col(c)) for c in presets.UPLOAD_MEASURES},
                            {c: text(c) for c in presets.CATEGORY_COLUMNS})
    rows = label_filter(read_table(spark, folder, "case_records")).distinct()
    training = _value_counts(rows, [], {c: F.col(c) for c in presets.UPLOAD_MEASURES},
                             {c: F.col(c) for c in presets.CATEGORY_COLUMNS})
    return drift(uploads, training)
