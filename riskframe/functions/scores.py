"""Fixed risk scores used to evaluate, audit and compare screening policies.

``screening_score`` is a simple published-style logistic rule on raw answer
codes: age band, high blood pressure and fair/poor self-rated health.  Its
coefficients are stated here as data; the evaluation operators never need to
know where a score came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.codes import binary_outcome

# Logistic screening rule: intercept and per-input coefficients.
SCREENING_RULE = {"intercept": -4.5, "age_band": 0.3, "high_bp": 0.87, "poor_health": 0.61}
# The same rule extended with BMI (in kg/m2).
SCREENING_RULE_BMI = {"intercept": -6.5, "age_band": 0.3, "high_bp": 0.87, "poor_health": 0.61,
                      "bmi": 0.0737}


def _rule_valid() -> Column:
    return (F.col("age_band").between(1, 13) & F.col("bp_code").between(1, 2)
            & F.col("gen_health_code").between(1, 5))


def _linear(rule: dict) -> Column:
    hb = F.when(F.col("bp_code") == 2, 1.0).otherwise(0.0)
    pg = F.when(F.col("gen_health_code") >= 4, 1.0).otherwise(0.0)
    eta = (F.lit(rule["intercept"]) + F.lit(rule["age_band"]) * F.col("age_band")
           + F.lit(rule["high_bp"]) * hb + F.lit(rule["poor_health"]) * pg)
    if "bmi" in rule:
        eta = eta + F.lit(rule["bmi"]) * (F.col("bmi_x100") / F.lit(100.0))
    return eta


def screening_score(rule: dict = SCREENING_RULE) -> Column:
    """Probability from the logistic screening rule; null when an input is out of range."""
    return F.when(F.coalesce(_rule_valid(), F.lit(False)),
                  F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(rule))))


def scored_outcomes(current: DataFrame, positive=(1,), negative=(2, 3), label: str = "y",
                    score: str = "p", keep: tuple = ()) -> DataFrame:
    """Rows with a defined 0/1 label and a defined screening score.

    ``current`` holds one row per record.  The label is 1 for ``positive``
    diabetes codes and 0 for ``negative`` ones; other rows drop out.
    """
    cols = ["record_id", "wave", binary_outcome("diabetes_code", positive, negative).alias(label),
            screening_score().alias(score), *keep]
    return current.select(*cols).filter(F.col(label).isNotNull() & F.col(score).isNotNull())


def rule_points() -> Column:
    """Points of the fixed comparator rule: age, BMI, inactivity, no daily fruit, high pressure.

    Any other code or a null in one of the five inputs makes the total null.
    """
    age = (F.when(F.col("age_band").between(1, 5), 0).when(F.col("age_band").between(6, 7), 2)
           .when(F.col("age_band").between(8, 9), 3).when(F.col("age_band").between(10, 13), 4))
    bmi = F.col("bmi_x100") / F.lit(100.0)
    bmi_pts = F.when(bmi < 25, 0).when(bmi < 30, 1).when(bmi.isNotNull(), 3)
    active = F.when(F.col("active_code") == 2, 2).when(F.col("active_code") == 1, 0)
    fruit = F.when(F.col("fruit_code") == 2, 1).when(F.col("fruit_code") == 1, 0)
    bp = F.when(F.col("bp_code") == 2, 2).when(F.col("bp_code") == 1, 0)
    return (age + bmi_pts + active + fruit + bp).cast("int")
