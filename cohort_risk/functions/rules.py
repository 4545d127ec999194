"""Decision rules: risk class, risk band, follow-up plan, display forms, field
alerts and modifiable risk factors. All are column expressions or joins with
small literal tables; cut-offs and token lists are parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets


def risk_class(prob: Column, threshold: Column | float) -> Column:
    """1 ("high risk") when prob >= threshold, else 0; a null probability is 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(prob >= t, 1).otherwise(0).cast("int")


def risk_label(cls: Column) -> Column:
    return F.when(cls == 1, F.lit("high risk")).otherwise(F.lit("low risk"))


def risk_band(prob: Column, cuts: Sequence[float] = presets.BAND_CUTS) -> Column:
    """'high' from the upper cut, 'intermediate' from the lower cut, else 'low'."""
    low, high = cuts
    return (F.when(prob >= high, F.lit("high"))
            .when(prob >= low, F.lit("intermediate"))
            .otherwise(F.lit("low")))


def care_plans(spark: SparkSession, plans=presets.CARE_PLANS,
               tests=presets.DIAGNOSTIC_TESTS) -> DataFrame:
    """The follow-up plan table, one row per band (a three-row literal)."""
    return spark.createDataFrame(
        [(b, m, u, t, s, len(tests)) for b, m, u, t, s in plans],
        "risk_band STRING, review_months INT, urgent_referral BOOLEAN, "
        "tumour_board BOOLEAN, specialist_follow_up BOOLEAN, n_tests INT")


def attach_care_plan(df: DataFrame, band_col: str = "risk_band",
                     plans: DataFrame | None = None) -> DataFrame:
    """Join each row to its band's plan. The plan table has one row per band."""
    plans = plans if plans is not None else care_plans(df.sparkSession)
    if band_col != "risk_band":
        plans = plans.withColumnRenamed("risk_band", band_col)
    return df.join(F.broadcast(plans), band_col, "left")


def percent_text(prob: Column, decimals: int = 1) -> Column:
    """100 x prob with a fixed number of decimals, half-even from the exact
    binary value, followed by '%'."""
    return F.concat(F.format_number(prob * 100.0, decimals), F.lit("%"))


def score_0_100(prob: Column) -> Column:
    """The probability as a whole 0-100 score, truncated."""
    return F.floor(prob * 100.0).cast("int")


def _in_tokens(text: Column, tokens: Sequence[str]) -> Column:
    return text.isin(*tokens)


def field_alert(field: Column, value: Column, number: Column, is_missing: Column) -> Column:
    """Grade one field value; returns ``struct(severity, reason)``.

    ``number`` is the value read as a decimal (null when it is not one) and
    ``is_missing`` marks missing tokens. Missing and numeric values follow the
    numeric rules (missing is normal); other text is matched, lower-cased and
    not trimmed, against the positive and negative token lists. First match wins.
    """
    f = F.lower(field)

    def alert(severity: str, reason: str | None) -> Column:
        return F.struct(F.lit(severity).alias("severity"),
                        F.lit(reason).cast("string").alias("reason"))

    numeric = (F.when(number < 0, alert("critical", "invalid_value"))
               .when(f.isin(*presets.AGE_FIELDS) & (number > presets.AGE_ALERT_ABOVE),
                     alert("warning", "high_age"))
               .when(f.isin(*presets.BMI_FIELDS) & (number >= presets.BMI_CRITICAL_FROM),
                     alert("critical", "high_bmi"))
               .when(f.isin(*presets.BMI_FIELDS) & (number >= presets.BMI_WARNING_FROM),
                     alert("warning", "overweight"))
               .otherwise(alert("normal", None)))
    text = F.lower(value)
    textual = (F.when(_in_tokens(text, presets.POSITIVE_TOKENS), alert("critical", "positive"))
               .when(_in_tokens(text, presets.NEGATIVE_TOKENS), alert("normal", None))
               .otherwise(alert("neutral", None)))
    return F.when(is_missing | number.isNotNull(), numeric).otherwise(textual)


def yes_flag(text: Column, tokens: Sequence[str] = presets.YES_TOKENS) -> Column:
    """True when the lower-cased (untrimmed) text is a yes token; null is false."""
    return F.coalesce(F.lower(text).isin(*tokens), F.lit(False))


def modifiable_factors(df: DataFrame, bmi: str = "imc", diabetes: str = "diabetis",
                       hypertension: str = "hipertensio") -> DataFrame:
    """Add obesity, diabetes and hypertension flags, their count and ``none_found``.

    ``bmi`` must already be numeric; absent columns raise no flag.
    """
    cols = set(df.columns)
    obesity = (F.coalesce(F.col(bmi) >= presets.OBESITY_BMI_FROM, F.lit(False))
               if bmi in cols else F.lit(False))
    diab = yes_flag(F.col(diabetes)) if diabetes in cols else F.lit(False)
    hyper = yes_flag(F.col(hypertension)) if hypertension in cols else F.lit(False)
    n = obesity.cast("int") + diab.cast("int") + hyper.cast("int")
    return df.select("*", obesity.alias("obesity"), diab.alias("diabetes"),
                     hyper.alias("hypertension"), n.cast("int").alias("n_factors"),
                     (n == 0).alias("none_found"))
