"""From registry rows to the model's training matrix, and the fitted
preprocessing: column decisions, vocabulary, imputation, scaling, clusters,
correlation pruning, class weights and the stratified splits.

Fitting aggregates on the executors and brings back only model-sized state
(column lists, levels, means, a feature-by-feature correlation matrix, centres).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.functions.ranking import hash_ranks, running_totals, seeded_hash
from cohort_risk.operators import clustering
from cohort_risk.operators.correlation import correlation
from cohort_risk.operators.encoding import (Vocabulary, distinct_levels, fit_vocabulary, one_hot_rows,
                                            vocabulary_table)
from cohort_risk.operators.prepare import (column_roles as roles_of, filled, kept_columns,
                                           label_filter, leakage_columns)
from cohort_risk.plans.registry import distinct_submissions
from cohort_risk.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_records")


# ----------------------------------------------------------------- columns
def leakage_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Registry columns dropped as leaky, with the first keyword each contains."""
    cols = _records(spark, folder).columns
    return spark.createDataFrame(leakage_columns(cols), "column_name STRING, keyword STRING")


def column_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that survive the leak, administrative and manual exclusions."""
    kept = kept_columns(_records(spark, folder).columns)
    return spark.createDataFrame(list(zip(kept, range(len(kept)))),
                                 "column_name STRING, position INT")


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each surviving column: id, audit, label, numeric or categorical."""
    df = _records(spark, folder)
    return spark.createDataFrame(roles_of(df, kept_columns(df.columns)),
                                 "column_name STRING, role STRING")


def select_present(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster variables present in the registry, in preset order."""
    present = clustering.select_present(_records(spark, folder).columns)
    return spark.createDataFrame(list(zip(present, range(len(present)))),
                                 "variable STRING, position INT")


def sentinel_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The eight measures with null and NaN replaced by -1, every row kept."""
    df = _records(spark, folder)
    return df.select("record_id", *[filled(F.col(c)).alias(c) for c in presets.MEASURES])


# ------------------------------------------------------------ the matrix
@dataclass
class MatrixSpec:
    """Which registry columns become which features."""

    numeric: list[str]
    categorical: list[str]
    vocabulary: Vocabulary
    label: str = presets.LABEL
    id_col: str = presets.ID_COLUMN

    @property
    def features(self) -> list[str]:
        return self.numeric + self.vocabulary.names()


def training_rows(records: DataFrame) -> DataFrame:
    """Distinct submissions with a valid label."""
    return distinct_submissions(label_filter(records))


# Columns the jobs add to registry rows; never features.
HELPER_COLUMNS = ("label", "split", "repeat_no", "fold")


def feature_columns(rows: DataFrame, exclude: tuple[str, ...] = HELPER_COLUMNS
                    ) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns, from the schema."""
    kept = [c for c in kept_columns(rows.columns) if c not in exclude]
    roles = dict(roles_of(rows, kept))
    return ([c for c in kept if roles[c] == "numeric"],
            [c for c in kept if roles[c] == "categorical"])


def matrix_spec(rows: DataFrame, vocab_rows: DataFrame | None = None,
                exclude: tuple[str, ...] = HELPER_COLUMNS) -> MatrixSpec:
    """Feature roles from the schema; vocabulary fitted on ``vocab_rows``
    (the training rows by default)."""
    numeric, categorical = feature_columns(rows, exclude)
    vocab = fit_vocabulary(vocab_rows if vocab_rows is not None else rows, categorical)
    return MatrixSpec(numeric=numeric, categorical=categorical, vocabulary=vocab)


def matrix_columns(df: DataFrame, spec: MatrixSpec) -> dict:
    """Feature name -> DOUBLE column: numeric features with null/NaN as -1,
    then the dummies."""
    cols = {c: filled(F.col(f"`{c}`")) for c in spec.numeric}
    source = {c: F.col(f"`{c}`") for c in df.columns}
    for name, col in spec.vocabulary.columns(source).items():
        cols[name] = col.cast("double")
    return cols


def wide_matrix(df: DataFrame, spec: MatrixSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """id, label, extra columns and one positional column ``f{i}`` per feature.

    Positional names avoid clashes between dummy names that differ only in
    case, which Spark resolves case-insensitively."""
    cols = matrix_columns(df, spec)
    return df.select(
        F.col(spec.id_col), F.col(spec.label).cast("int").alias("label"), *extra,
        *[cols[f].alias(f"f{i}") for i, f in enumerate(spec.features)])


#: Tasks per core that share the rows of a fit: enough that no core waits long for another.
TASKS_PER_CORE = 3


def coded_rows(df: DataFrame, spec: MatrixSpec) -> DataFrame:
    """What ``matrix_of_codes`` makes the matrix from, one short row per submission.

    id, label, the numeric features ``n{i}`` and for each text column ``t{i}``, the place of its
    level among the kept ones: from 1, and 0 for any other text or null. Copies of a submission
    are removed here, as numbers are grouped without a sort.
    """
    codes = [F.coalesce(F.array_position(F.array(*map(F.lit, levels)), F.col(f"`{c}`").cast("string")),
                        F.lit(0)).cast("int") if levels else F.lit(0)
             for c, levels in spec.vocabulary.levels.items()]
    coded = df.select(F.col(spec.id_col), F.col(spec.label).cast("int").alias("label"),
                      *[filled(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(spec.numeric)],
                      *[code.alias(f"t{i}") for i, code in enumerate(codes)])
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return distinct_submissions(coded.repartition(tasks, spec.id_col))


def matrix_of_codes(coded: DataFrame, spec: MatrixSpec) -> DataFrame:
    """The columns of ``wide_matrix`` from ``coded_rows``."""
    dummies = [(F.col(f"t{i}") == place).cast("double")
               for i, levels in enumerate(spec.vocabulary.levels.values())
               for place in range(1, len(levels) + 1)]
    features = [*[F.col(f"n{i}") for i in range(len(spec.numeric))], *dummies]
    return coded.select(spec.id_col, "label", *[x.alias(f"f{i}") for i, x in enumerate(features)])


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric training matrix in long form: one row per record and
    feature, with the row's label."""
    rows = training_rows(_records(spark, folder))
    numeric, categorical = feature_columns(rows)
    label = F.col(presets.LABEL).cast("int").alias("label")
    dummies = one_hot_rows(rows, ["record_id", presets.LABEL], categorical,
                           vocabulary_table(rows, categorical))
    encoded = dummies.select("record_id", F.col("dummy").alias("feature"),
                             F.col("value").cast("double").alias("value"), label)
    if not numeric:
        return encoded
    return rows.select(
        "record_id", label,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), filled(F.col(f"`{c}`")).alias("value"))
                            for c in numeric])).alias("p")
    ).select("record_id", "p.feature", "p.value", "label").unionByName(encoded)


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Kept levels of each text feature, with dummy names and positions."""
    rows = label_filter(_records(spark, folder))
    return vocabulary_table(rows, presets.CATEGORY_COLUMNS)


def stage_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts after loading, cleaning and encoding."""
    df = _records(spark, folder)
    kept = kept_columns(df.columns)
    valid = label_filter(df)
    numeric, categorical = feature_columns(valid)
    levels = distinct_levels(valid.dropDuplicates(["record_id"]), categorical)
    n_dummies = levels.groupBy("column_name").count().agg(F.sum(F.col("count") - 1)).first()[0] or 0
    n_encoded = len(numeric) + n_dummies + 1
    counts = df.agg(F.count(F.lit(1)).alias("loaded"),
                    F.count(F.when(F.col(presets.LABEL).isin(*presets.VALID_LABELS), 1))
                    .alias("cleaned"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("loaded").alias("stage"), F.col("loaded").alias("n_rows"),
                 F.lit(len(df.columns)).cast("long").alias("n_cols")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("n_rows"),
                 F.lit(len(kept)).cast("long").alias("n_cols")),
        F.struct(F.lit("encoded").alias("stage"), F.col("cleaned").alias("n_rows"),
                 F.lit(n_encoded).cast("long").alias("n_cols")),
    )).alias("s")).select("s.*")


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows and weight (negatives weigh 1, positives n0 / n1)."""
    n0, n1 = (F.count(F.when(F.col(presets.LABEL) == label, 1)) for label in presets.VALID_LABELS)
    counts = training_rows(_records(spark, folder)).agg(n0.alias("n0"), n1.alias("n1"))
    positive = F.when(F.col("n1") > 0, F.col("n0") / F.col("n1"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(0).alias("label"), F.col("n0").alias("n"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("n"), positive.alias("weight")))))


# --------------------------------------------------------- cluster stage
def _cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(_records(spark, folder))


def mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Imputation mean and count of usable values per cluster variable."""
    rows = _cluster_rows(spark, folder)
    return clustering.mean_impute_fit(rows, clustering.select_present(rows.columns))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each imputed cluster variable."""
    rows = _cluster_rows(spark, folder)
    means = {r["variable"]: r["mean"] for r in
             clustering.mean_impute_fit(rows, clustering.select_present(rows.columns)).collect()
             if r["mean"] is not None}
    return clustering.standardize_fit(rows, means)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Two cluster centres on the standardized cluster variables, best of ten."""
    rows = _cluster_rows(spark, folder)
    stage = clustering.fit_cluster_stage(rows)
    return spark.createDataFrame(
        [(k, v, float(c[i])) for k, c in enumerate(stage.centers)
         for i, v in enumerate(stage.variables)],
        "cluster INT, variable STRING, center DOUBLE")


# ------------------------------------------------------------------ splits
def holdout_quotas(counts: dict[int, int], test_size: float = presets.TEST_SIZE) -> dict[int, int]:
    """Holdout rows per class: ceil(test_size n) shared by largest remainder,
    ties to the smaller label."""
    n = sum(counts.values())
    h = math.ceil(test_size * n)
    base = {c: (h * m) // n for c, m in counts.items()} if n else {c: 0 for c in counts}
    left = h - sum(base.values())
    order = sorted(counts, key=lambda c: (-((h * counts[c]) % n if n else 0), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split_of(rows: DataFrame, label: str = "label",
                        test_size: float = presets.TEST_SIZE,
                        seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('test' or 'train'): within each class the rows with the
    lowest seeded hash of their id go to the holdout, as many as the quota."""
    counts = {int(r[label]): int(r["n"]) for r in
              rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, test_size)
    keyed = rows.withColumn("__h", seeded_hash(seed, F.col("record_id")))
    ranked = hash_ranks(keyed, [label], "__h", ["record_id"], rank_col="__rank")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn(
        "split", F.when(F.col("__rank") < quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__h", "__rank")


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = training_rows(_records(spark, folder))
    return rows.withColumn("label", F.col(presets.LABEL).cast("int"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded stratified 80/20 holdout of the labelled registry rows."""
    split = stratified_split_of(labelled_rows(spark, folder).select("record_id", "label"))
    return split.select("record_id", "label", "split")


def repeated_kfold_of(rows: DataFrame, label: str = "label", k: int = presets.CV_FOLDS,
                      repeats: int = presets.CV_REPEATS,
                      seed: int = presets.SPLIT_SEED) -> DataFrame:
    """One row per input row and repeat with its ``fold``. In each repeat rows
    are ordered by a seeded hash within their class, the count carries on from
    class to class, and the position modulo k is the fold, so class and total
    fold sizes differ by at most one."""
    counts = {int(r[label]): int(r["n"]) for r in
              rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    offset, start = F.lit(0), 0
    for c in sorted(counts):
        offset = F.when(F.col(label) == c, F.lit(start)).otherwise(offset)
        start += counts[c]
    reps = rows.withColumn("repeat_no", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    keyed = reps.withColumn("__h", seeded_hash(seed, F.col("repeat_no"), F.col("record_id")))
    ranked = hash_ranks(keyed, ["repeat_no", label], "__h", ["record_id"], rank_col="__rank")
    return ranked.withColumn("fold", F.pmod(F.col("__rank") + offset, F.lit(k)).cast("int")) \
        .drop("__h", "__rank")


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    split = stratified_split_of(labelled_rows(spark, folder))
    return split.where(F.col("split") == "train")


def repeated_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Ten repeats of five stratified folds over the training rows."""
    rows = train_rows(spark, folder).select("record_id", "label")
    return repeated_kfold_of(rows).select(
        "record_id", F.col("repeat_no").cast("int").alias("repeat_no"), "label", "fold")


def ordered_fold_sizes(counts: dict[int, int], k: int) -> dict[int, list[int]]:
    """Rows of each class per fold when classes occupy consecutive positions
    (label order) dealt round-robin into k folds."""
    sizes, start = {}, 0
    for c in sorted(counts):
        n = counts[c]
        # Integers p in [start, start + n) with p mod k == i.
        sizes[c] = [(start + n - 1 - i) // k - (start - 1 - i) // k for i in range(k)]
        start += n
    return sizes


def ordered_kfold_of(rows: DataFrame, label: str = "label", order_col: str = "record_id",
                     k: int = presets.CALIBRATION_FOLDS) -> DataFrame:
    """Unshuffled stratified folds: within each class, rows in ``order_col``
    order fill fold 0, then fold 1, and so on, in blocks whose sizes follow the
    round-robin deal of the label-sorted positions."""
    counts = {int(r[label]): int(r["n"]) for r in
              rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = ordered_fold_sizes(counts, k)
    numbered = running_totals(rows.withColumn("__one", F.lit(1)), [label], [order_col],
                              ["__one"], prefix="__rank")
    r = F.col("__rank__one")
    fold = F.lit(k - 1)
    for c in sorted(sizes):
        bounds = np.cumsum(sizes[c]).tolist()
        per_class = F.lit(k - 1)
        for i in reversed(range(k)):
            per_class = F.when(r < F.lit(bounds[i]), F.lit(i)).otherwise(per_class)
        fold = F.when(F.col(label) == c, per_class).otherwise(fold)
    return numbered.withColumn("fold", fold.cast("int")).drop("__one", "__rank__one")


def ordered_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered stratified five folds of the training rows for calibration."""
    rows = train_rows(spark, folder).select("record_id", "label")
    return ordered_kfold_of(rows).select("record_id", "label", "fold")


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stage fitted on the training split, applied to both splits."""
    rows = stratified_split_of(labelled_rows(spark, folder))
    stage = clustering.fit_cluster_stage(rows.where(F.col("split") == "train"))
    feats = stage.feature_columns({c: F.col(f"`{c}`") for c in rows.columns})
    return rows.select("record_id", "split", feats["cluster_group"].alias("cluster_group"),
                       feats["dist_cluster_0"].alias("dist_cluster_0"),
                       feats["dist_cluster_1"].alias("dist_cluster_1"))


# ------------------------------------------------------------- correlation
def corr_pairs(features: list[str], corr: np.ndarray, label_name: str = presets.LABEL):
    """(col_a, col_b, abs_corr) for every pair in order, label last; NaN -> None."""
    names = features + [label_name]
    out = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            v = abs(float(corr[i, j]))
            out.append((names[i], names[j], None if math.isnan(v) else v))
    return out


def pruned_features(features: list[str], corr: np.ndarray,
                    threshold: float = presets.CORR_THRESHOLD) -> list[str]:
    """Features dropped for near-duplicate correlation: for each pair i < j
    strictly above the threshold, drop j if i relates strictly more to the
    label, else drop i. Every pair is judged, dropped members included."""
    p = len(features)
    a = np.abs(corr)
    dropped: list[str] = []
    seen = set()
    for i in range(p):
        for j in range(i + 1, p):
            v = a[i, j]
            if math.isnan(v) or not v > threshold:
                continue
            li, lj = a[i, p], a[j, p]
            drop = features[j] if (not math.isnan(li) and not math.isnan(lj) and li > lj) \
                else features[i]
            if drop not in seen:
                seen.add(drop)
                dropped.append(drop)
    return dropped


def _training_corr(spark: SparkSession, folder: str):
    rows = training_rows(_records(spark, folder))
    spec = matrix_spec(rows)
    names = [f"f{i}" for i in range(len(spec.features))]
    return spec.features, correlation(wide_matrix(rows, spec), [*names, "label"])


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """|Pearson correlation| of every pair of training features and the label."""
    features, corr = _training_corr(spark, folder)
    return spark.createDataFrame(corr_pairs(features, corr),
                                 "col_a STRING, col_b STRING, abs_corr DOUBLE")


def corr_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Features removed as near-duplicates of a feature more related to the label."""
    features, corr = _training_corr(spark, folder)
    return spark.createDataFrame([(f,) for f in pruned_features(features, corr)],
                                 "feature STRING")
