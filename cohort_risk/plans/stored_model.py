"""Scoring with a stored model: a boosted tree ensemble given as a node table
(``tree_nodes``) and a fitted cluster stage (``cluster_model``).

Both are model-sized and are loaded to the driver once (their size is
checked); the registry and upload tables are scored by projections compiled
from them, so scoring never shuffles the data it scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions import rules
from cohort_risk.operators.clustering import ClusterStage
from cohort_risk.operators.features import feature_columns
from cohort_risk.operators.trees import TreeEnsemble, sigmoid
from cohort_risk.plans.registry import distinct_submissions, latest_submissions
from cohort_risk.plans.uploads import LINE_KEYS, line_reason, quarantine_reasons
from cohort_risk.sources.tables import read_table
from cohort_risk.sources.uploads import parse_upload


def load_cluster_stage(spark: SparkSession, folder: str) -> ClusterStage:
    stage_table = read_table(spark, folder, "cluster_model")
    if stage_table.count() > 10_000:
        raise ValueError("cluster stage table is larger than a fitted stage can be")
    return ClusterStage.from_table(stage_table)


def load_stored_model(spark: SparkSession, folder: str) -> tuple[TreeEnsemble, ClusterStage]:
    ensemble = TreeEnsemble.from_node_table(read_table(spark, folder, "tree_nodes"))
    return ensemble, load_cluster_stage(spark, folder)


def model_features(spark: SparkSession, folder: str) -> list[str]:
    """Names of the features that the stored trees split on, by first appearance."""
    first = (read_table(spark, folder, "tree_nodes").where(F.col("feature").isNotNull())
             .groupBy("feature").agg(F.min(F.struct("tree", "node")).alias("first")))
    return [r["feature"] for r in first.orderBy("first", "feature").collect()]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_records")


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest stored cluster centre of every registry row."""
    stage = load_cluster_stage(spark, folder)
    df = _records(spark, folder)
    feats = stage.feature_columns({c: F.col(f"`{c}`") for c in df.columns})
    return df.select("record_id", feats["cluster_group"].alias("cluster_group"))


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every registry row to each stored cluster centre."""
    stage = load_cluster_stage(spark, folder)
    df = _records(spark, folder)
    feats = stage.feature_columns({c: F.col(f"`{c}`") for c in df.columns})
    return df.select("record_id", *[feats[f"dist_cluster_{i}"].alias(f"dist_cluster_{i}")
                                    for i in range(stage.k)])


def score_records(df: DataFrame, ensemble: TreeEnsemble, stage: ClusterStage,
                  keep: list[str] | None = None) -> DataFrame:
    """Append ``margin`` and ``prob`` to registry rows. Only the ``keep``
    columns (all by default) and the features pass through the Python workers,
    so callers name the few they need."""
    cols = feature_columns(df, ensemble.features, stage)
    return ensemble.with_margin(df, cols, keep=keep).withColumn("prob", sigmoid(F.col("margin")))


def model_inputs(df: DataFrame, ensemble: TreeEnsemble, stage: ClusterStage | None) -> list[str]:
    """The source columns the ensemble and cluster stage read: a column named
    by a feature, the column of a one-hot feature ``{column}_{level}``, or a
    cluster variable."""
    variables = set(stage.variables) if stage else set()
    return [c for c in df.columns
            if c in variables or any(f == c or f.startswith(c + "_") for f in ensemble.features)]


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Uncalibrated recurrence probability of every registry row."""
    ensemble, stage = load_stored_model(spark, folder)
    return score_records(_records(spark, folder), ensemble, stage, keep=["record_id"]).select(
        "record_id", "margin", "prob")


def parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return parse_upload(read_table(spark, folder, "score_uploads"))


def score_lines(parsed: DataFrame, ensemble: TreeEnsemble, stage: ClusterStage,
                threshold: float = presets.DEFAULT_THRESHOLD,
                keep: list[str] | None = None) -> DataFrame:
    """Score typed upload lines: margin, probability, class, band, cluster.
    ``keep`` names the input columns carried to the output (all by default)."""
    cols = feature_columns(parsed, ensemble.features, stage)
    cluster = stage.feature_columns({c: F.col(f"`{c}`") for c in parsed.columns})
    p = F.col("risk_prob")
    with_cluster = parsed.select("*", cluster["cluster_group"].alias("cluster_group"))
    keep = None if keep is None else [*keep, "cluster_group"]
    return (ensemble.with_margin(with_cluster, cols, keep=keep)
            .withColumn("risk_prob", sigmoid(F.col("margin")))
            .withColumn("risk_class", rules.risk_class(p, threshold))
            .withColumn("risk_band", rules.risk_band(p)))


def score_with_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability, class, band and cluster of every uploaded line."""
    ensemble, stage = load_stored_model(spark, folder)
    return score_lines(parsed_uploads(spark, folder), ensemble, stage,
                       keep=list(LINE_KEYS)).select(
        *LINE_KEYS, "margin", "risk_prob", "risk_class", "risk_band", "cluster_group")


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded lines projected onto the model's feature list, in long form."""
    features = model_features(spark, folder)
    parsed = parsed_uploads(spark, folder)
    cols = feature_columns(parsed, features, cluster=None, absent_fill=0.0)
    return parsed.select(*LINE_KEYS, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                 cols[f].alias("value")) for i, f in enumerate(features)]))
        .alias("a")).select(*LINE_KEYS, "a.*")


def attributions(spark: SparkSession, folder: str,
                 with_values: bool = False) -> tuple[DataFrame, list[str]]:
    """Per distinct registry row: arrays of attributions and, if asked for, feature values in
    model feature order, and the base value; then the features.

    Copies are removed after the features are made, as numbers are grouped without a sort.
    """
    ensemble, stage = load_stored_model(spark, folder)
    records = _records(spark, folder)
    made = feature_columns(records, ensemble.features, stage)
    cols = {f: F.col(f"x{i}") for i, f in enumerate(ensemble.features)}
    rows = distinct_submissions(records.select(
        "record_id", *[made[f].alias(f"x{i}") for i, f in enumerate(ensemble.features)]))
    return (ensemble.shap_frame(rows, ["record_id"], cols, with_values=with_values),
            ensemble.features)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Tree SHAP attribution of every distinct registry row to every feature."""
    frame, features = attributions(spark, folder)
    names = F.array(*[F.lit(f) for f in features])
    return frame.select("record_id", "base", F.posexplode("attributions").alias("i", "attribution")) \
        .select("record_id", F.element_at(names, F.col("i") + 1).alias("feature"),
                "attribution", "base")


def shap_summary(spark: SparkSession, folder: str, top: int = presets.SHAP_TOP) -> DataFrame:
    """The features with the largest mean absolute attribution, with spread and
    correlation between the feature value and its attribution."""
    frame, features = attributions(spark, folder, with_values=True)
    names = F.array(*[F.lit(f) for f in features])
    long = frame.select(F.posexplode(F.arrays_zip("values", "attributions")).alias("i", "va")) \
        .select(F.element_at(names, F.col("i") + 1).alias("feature"),
                F.col("va.values").alias("x"), F.col("va.attributions").alias("a"))
    per = long.groupBy("feature").agg(
        F.avg(F.abs("a")).alias("mean_abs"),
        F.stddev_pop("a").alias("std_attr"),
        F.covar_pop("x", "a").alias("__cov"),
        F.stddev_pop("x").alias("__sx"))
    corr = F.when((F.col("__sx") > 0) & (F.col("std_attr") > 0),
                  F.col("__cov") / (F.col("__sx") * F.col("std_attr")))
    # One row per model feature: the ranking window is model-sized.
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return (per.select("feature", "mean_abs", "std_attr", corr.alias("corr_value"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", "feature", "mean_abs", "std_attr", "corr_value"))


def top_factor_of(frame: DataFrame, features: list[str], id_cols: list[str]) -> DataFrame:
    """Per row, the feature with the largest absolute attribution (earliest in
    model order on ties), marked (+) when positive, else (-)."""
    names = F.array(*[F.lit(f) for f in features])
    absd = F.transform("attributions", lambda a: F.abs(a))
    pos = F.array_position(absd, F.array_max(absd))
    val = F.element_at("attributions", pos.cast("int"))
    name = F.element_at(names, pos.cast("int"))
    return frame.select(*id_cols, F.concat(name, F.when(val > 0, F.lit(" (+)"))
                                           .otherwise(F.lit(" (-)"))).alias("top_factor"))


def top_factor(spark: SparkSession, folder: str) -> DataFrame:
    """The feature that moves each registry row's risk most, with its direction."""
    frame, features = attributions(spark, folder)
    return top_factor_of(frame, features, ["record_id"])


def centre_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: mean predicted risk of the current cohort next to its
    observed recurrence rate."""
    ensemble, stage = load_stored_model(spark, folder)
    records = _records(spark, folder)
    cohort = latest_submissions(
        records, ["centro", presets.LABEL, *model_inputs(records, ensemble, stage)]).where(
        F.col(presets.LABEL).isin(*presets.VALID_LABELS))
    scored = score_records(cohort, ensemble, stage, keep=["centro", presets.LABEL])
    return scored.groupBy("centro").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prob").alias("mean_prob"),
        F.avg((F.col("prob") >= 0.6).cast("double")).alias("high_share"),
        F.avg((F.col(presets.LABEL) == 1).cast("double")).alias("observed_rate"),
    ).withColumn("gap", F.col("mean_prob") - F.col("observed_rate"))


def upload_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: lines, quarantined lines, risk band counts and mean risk."""
    ensemble, stage = load_stored_model(spark, folder)
    raw = read_table(spark, folder, "score_uploads")
    scored = score_lines(parse_upload(raw), ensemble, stage, keep=["batch_id"])
    per_batch = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("risk_band") == "high", 1)).alias("n_high"),
        F.count(F.when(F.col("risk_band") == "intermediate", 1)).alias("n_intermediate"),
        F.count(F.when(F.col("risk_band") == "low", 1)).alias("n_low"),
        F.avg("risk_prob").alias("mean_prob"))
    quarantined = quarantine_reasons(raw).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_quarantined"))
    return per_batch.join(quarantined, "batch_id", "left").select(
        "batch_id", "n_lines", F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"),
        "n_high", "n_intermediate", "n_low", "mean_prob")


REVIEW_YEARS = 2


def review_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital and month, the reviews that uploaded patients need under the care plan.

    Each distinct line is a patient, reviewed for two years from the month (UTC) of the
    upload at the interval of its risk band. Lines with a measure that is no number are left out.
    """
    ensemble, stage = load_stored_model(spark, folder)
    raw = read_table(spark, folder, "score_uploads").distinct()
    usable = raw.where(~F.coalesce(line_reason(raw) == "bad_number", F.lit(False)))
    scored = score_lines(parse_upload(usable), ensemble, stage, keep=["centro", "uploaded_at"])
    utc = F.to_utc_timestamp("uploaded_at", F.current_timezone())
    patients = (scored.groupBy("centro", F.trunc(utc, "month").alias("uploaded"),
                               "risk_band").agg(F.count(F.lit(1)).alias("n")))
    plans = rules.attach_care_plan(patients)
    due = F.expr(f"sequence(review_months, {12 * REVIEW_YEARS}, review_months)")
    reviews = plans.select("centro", "uploaded", "risk_band", "n", F.explode(due).alias("after"))
    return (reviews.groupBy("centro", F.add_months("uploaded", F.col("after")).alias("month"))
            .agg(*[F.coalesce(F.sum(F.when(F.col("risk_band") == band, F.col("n"))), F.lit(0))
                   .alias(f"n_{band}") for band in ("high", "intermediate", "low")],
                 F.sum("n").alias("n_reviews")))
