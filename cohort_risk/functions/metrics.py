"""Model-quality metrics as grouped DataFrame aggregations.

Every metric takes a table of (group columns, label, probability) rows and
returns one row per group. Label is 0/1; probabilities are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions.joins import join_keys
from cohort_risk.functions.ranking import running_totals


def brier_score(df: DataFrame, by: Sequence[str], label: str, prob: str) -> DataFrame:
    """Per group: ``n`` rows and ``brier``, the mean of (prob - label)^2."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(prob) - F.col(label), 2)).alias("brier"))


def log_loss(df: DataFrame, by: Sequence[str], label: str, prob: str,
             eps: float = 1e-15) -> DataFrame:
    """Per group: unweighted mean negative log-likelihood, p clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("logloss"))


def roc_auc(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Per group: ``n_pos``, ``n_neg`` and the exact ROC AUC.

    AUC counts positive-negative pairs ranked correctly plus half the ties, over
    all such pairs; it is null when a class is absent. Ties are pooled first
    (one row per distinct score), then a skew-safe running sum of negatives
    below each score gives the Mann-Whitney count.
    """
    by = list(by)
    y = F.col(label).cast("long")
    pooled = df.groupBy(*by, score).agg(
        F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg"))
    ranked = running_totals(pooled, by, [score], ["__neg"], prefix="__below")
    return ranked.groupBy(*by).agg(
        F.sum("__pos").alias("n_pos"),
        F.sum("__neg").alias("n_neg"),
        F.sum(F.col("__pos") * (F.col("__below__neg") + F.col("__neg") / 2.0)).alias("__u"),
    ).select(
        *by, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("__u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def approx_roc_auc(df: DataFrame, by: Sequence[str], label: str, score: str,
                   bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Per group: ROC AUC from at most ``bins`` equal-frequency score groups.

    Bin edges are approximate quantiles of the group's scores, so every bin holds
    about 1/``bins`` of the rows apart from exact ties, which are counted as half
    exactly. Pairs split across bins are ranked by bin; pairs inside a bin count
    one half, which bounds the error by about half the largest bin share.
    """
    by = list(by)
    probs = [i / bins for i in range(1, bins)]
    edges = df.groupBy(*by).agg(
        F.percentile_approx(score, probs, accuracy).alias("__edges"))
    y = F.col(label).cast("long")
    binned = (join_keys(df, edges, by)
              .withColumn("__bin", F.size(F.filter("__edges", lambda e: e < F.col(score))))
              .groupBy(*by, "__bin")
              .agg(F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg")))
    # One row per group and bin: at most `bins` rows per window partition.
    w = Window.partitionBy(*by).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    return (binned.withColumn("__below", F.coalesce(F.sum("__neg").over(w), F.lit(0)))
            .groupBy(*by)
            .agg(F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"),
                 F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2.0)).alias("__u"))
            .select(*by, F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                                F.col("__u") / (F.col("__p") * F.col("__n"))).alias("auc")))


def calibration_curve(df: DataFrame, by: Sequence[str], label: str, prob: str,
                      n_bins: int = presets.CALIBRATION_BINS) -> DataFrame:
    """Reliability curve: per group and non-empty equal-width bin, ``n``, mean
    probability and event rate. The bin is the number of inner edges
    (1/n_bins, ..., (n_bins-1)/n_bins) strictly below p, so an edge value goes to
    the lower bin and 1.0 to the last bin."""
    p = F.col(prob)
    bin_ = sum((F.when(p > F.lit(i / n_bins), 1).otherwise(0) for i in range(1, n_bins)),
               F.lit(0))
    return (df.where(p.isNotNull())
            .groupBy(*by, bin_.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(prob).alias("prob_pred"),
                 F.avg(F.col(label).cast("double")).alias("prob_true")))


def threshold_grid(steps: int = presets.THRESHOLD_STEPS) -> list[float]:
    """``steps`` thresholds evenly spaced over [0, 1]: i * (1 / (steps - 1))."""
    step = 1.0 / (steps - 1)
    return [i * step for i in range(steps)]


def sensitivity_sweep(df: DataFrame, by: Sequence[str], label: str, prob: str,
                      steps: int = presets.THRESHOLD_STEPS,
                      eps: float = presets.SENSITIVITY_EPS) -> DataFrame:
    """Sensitivity at each grid threshold, per group.

    For every group present in ``df`` and each i in 0..steps-1 with
    t = i * (1/(steps-1)): ``tp`` positives with prob >= t, ``fn`` the other
    positives (null prob included), sensitivity tp / (tp + fn + eps). One pass:
    each positive counts at the highest grid index it reaches, and a reverse
    running sum over the (bounded) grid gives tp.
    """
    by = list(by)
    step = 1.0 / (steps - 1)
    p = F.col(prob)
    k0 = F.floor(p * (steps - 1)).cast("int")
    # Correct floating-point edge cases so that reach = max{i : i*step <= p}.
    k1 = F.when(((k0 + 1) <= steps - 1) & ((k0 + 1) * F.lit(step) <= p), k0 + 1).otherwise(k0)
    reach = F.when(p.isNull(), F.lit(-1)).otherwise(
        F.when(k1 * F.lit(step) > p, k1 - 1).otherwise(k1))
    reach = F.least(reach, F.lit(steps - 1))
    positives = df.where(F.col(label) == 1)
    per_reach = positives.groupBy(*by, reach.alias("__reach")).agg(
        F.count(F.lit(1)).alias("__cnt"))
    full = (df.select(*by).distinct()
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
            .withColumn("threshold", F.col("i") * F.lit(step)))
    counts = join_keys(full, per_reach.withColumnRenamed("__reach", "i"), [*by, "i"], "left") \
        .fillna(0, subset=["__cnt"])
    w_ge = Window.partitionBy(*by).orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    totals = per_reach.groupBy(*by).agg(F.sum("__cnt").alias("__npos"))
    out = (join_keys(counts.withColumn("tp", F.sum("__cnt").over(w_ge)), totals, by, "left")
           .withColumn("tp", F.col("tp").cast("long"))
           .withColumn("fn", (F.coalesce(F.col("__npos"), F.lit(0)) - F.col("tp")).cast("long")))
    return out.select(
        *by, "i", "threshold", "tp", "fn",
        (F.col("tp") / (F.col("tp") + F.col("fn") + F.lit(eps))).alias("sensitivity"))


def select_threshold(sweep: DataFrame, by: Sequence[str],
                     target: float = presets.SENSITIVITY_TARGET) -> DataFrame:
    """Per group: ``first_failing`` (smallest threshold whose sensitivity misses
    the target, else 1.0) and ``last_passing`` (largest threshold meeting it,
    else 0.0), with the sensitivity at ``last_passing``."""
    s, t = F.col("sensitivity"), F.col("threshold")
    agg = sweep.groupBy(*by).agg(
        F.coalesce(F.min(F.when(s < target, t)), F.lit(1.0)).alias("first_failing"),
        F.coalesce(F.max(F.when(s >= target, t)), F.lit(0.0)).alias("last_passing"),
        F.max_by(s, F.when(s >= target, t)).alias("__sens_pass"),
        F.min_by(s, t).alias("__sens_zero"),
    )
    return agg.select(
        *by, "first_failing", "last_passing",
        F.coalesce(F.col("__sens_pass"), F.col("__sens_zero")).alias("sensitivity_at_last_passing"))
