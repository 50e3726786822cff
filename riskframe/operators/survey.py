"""Design-based survey estimates: Kish effective size, Taylor-linearized SEs, weighted rates.

All estimators aggregate partially on the executors; the only shuffles move
one row per group (or per primary sampling unit), never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.959964


def _w(weight) -> Column:
    return F.col(weight).cast("double") if isinstance(weight, str) else weight


def kish(rows: DataFrame, keys, weight: str = "w", total_row: bool = False) -> DataFrame:
    """n, sum_w, sum_w2, n_eff = (sum w)^2 / sum w^2, deff = n / n_eff and sqrt(deff).

    With ``total_row`` and one key, a grand-total row with a null key is added
    (a rollup).
    """
    keys = list(keys)
    w = _w(weight)
    grouped = rows.rollup(*keys) if total_row else rows.groupBy(*keys)
    agg = grouped.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("sum_w"), F.sum(w * w).alias("sum_w2"))
    if total_row and len(keys) > 1:
        raise ValueError("total_row supports a single key")
    n_eff = F.col("sum_w") * F.col("sum_w") / F.col("sum_w2")
    return agg.select(*keys, "n", "sum_w", "sum_w2", n_eff.alias("n_eff"),
                      (F.col("n") / n_eff).alias("deff"), F.sqrt(F.col("n") / n_eff).alias("ci_factor"))


def taylor_se(rows: DataFrame, keys, outcome: str = "y", weight: str = "w", stratum: str = "stratum",
              psu: str = "psu") -> DataFrame:
    """Weighted mean of ``outcome`` per key group with its design-based (Taylor) SE.

    Per PSU i of stratum h, z_hi = sum w (y - p) / W; the variance is
    sum_h n_h / (n_h - 1) * sum_i (z_hi - mean_h z)^2, with single-PSU strata
    adding zero.  Rows are first reduced to one row per PSU.
    Returns keys, n, sum_w, sum_w2, p, se_design.
    """
    keys = list(keys)
    w, y = _w(weight), F.col(outcome).cast("double")
    per_psu = rows.groupBy(*keys, stratum, psu).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(w).alias("_sw"), F.sum(w * w).alias("_sw2"),
        F.sum(w * y).alias("_swy"))
    group = Window.partitionBy(*keys)
    per_psu = (per_psu.withColumn("_W", F.sum("_sw").over(group))
               .withColumn("_p", F.sum("_swy").over(group) / F.col("_W"))
               .withColumn("_z", (F.col("_swy") - F.col("_p") * F.col("_sw")) / F.col("_W")))
    per_stratum = per_psu.groupBy(*keys, stratum).agg(
        F.count(F.lit(1)).alias("_nh"), F.var_samp("_z").alias("_vz"),
        F.sum("_n").alias("_n"), F.sum("_sw").alias("_sw"), F.sum("_sw2").alias("_sw2"),
        F.sum("_swy").alias("_swy"))
    contrib = F.when(F.col("_nh") > 1, F.col("_nh") * F.col("_vz")).otherwise(F.lit(0.0))
    out = per_stratum.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.sum("_sw").alias("sum_w"), F.sum("_sw2").alias("sum_w2"),
        (F.sum("_swy") / F.sum("_sw")).alias("p"), F.sqrt(F.sum(contrib)).alias("se_design"))
    return out


def weighted_rate(rows: DataFrame, keys, outcome: str = "y", weight: str = "w") -> DataFrame:
    """n, sum_w and the weighted mean of ``outcome`` per key group."""
    w = _w(weight)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("sum_w"),
                                   (F.sum(w * F.col(outcome)) / F.sum(w)).alias("rate"))


def direct_standardization(rows: DataFrame, unit: str, stratum: str, strata: list, outcome: str = "y",
                           weight: str = "w") -> DataFrame:
    """Crude and directly standardized weighted rate per unit.

    The reference mix is the share of total weight per stratum over all rows;
    a unit lacking any of ``strata`` gets a null standardized rate.
    """
    w = _w(weight)
    cells = rows.groupBy(unit, stratum).agg(F.count(F.lit(1)).alias("_n"), F.sum(w).alias("_sw"),
                                            F.sum(w * F.col(outcome)).alias("_swy"))
    mix = cells.groupBy(stratum).agg(F.sum("_sw").alias("_ref"))
    mix = mix.withColumn("_share", F.col("_ref") / F.sum("_ref").over(Window.partitionBy()))
    # At most one row per stratum: a small table.
    joined = cells.join(F.broadcast(mix.select(stratum, "_share")), stratum, "inner")
    valid = F.col(stratum).isin(list(strata))
    return joined.groupBy(unit).agg(
        F.sum("_n").cast("bigint").alias("n"), (F.sum("_swy") / F.sum("_sw")).alias("crude"),
        F.when(F.count_distinct(F.when(valid, F.col(stratum))) == len(strata),
               F.sum(F.when(valid, F.col("_share") * F.col("_swy") / F.col("_sw")))).alias("standardized"))
