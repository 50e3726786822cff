"""Association screens of risk factors against diabetes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import association as assoc
from riskframe.plans import common
from riskframe.plans.sql_common import BINARY_ROWS_CTE, CURRENT_CTE, EXTRACT_CTE, KEEP_ALL_CTE

BINARY_FACTORS = ["bp", "chol_high", "chol_check", "smoked", "stroke", "heart", "active", "fruit",
                  "veg", "heavy_drink", "insured", "cost_barrier", "walk", "sex"]
ORDINAL_FACTORS = ["gen_health", "age_band", "education", "income", "mental_days", "physical_days"]
MULTI_LEVEL_FACTORS = ["gen_health", "age_band", "education", "income", "bp", "active"]


def binary_screen(spark: SparkSession, root: str) -> DataFrame:
    """Weighted exposure share, rates, risk ratio, odds ratio with interval and V per binary factor."""
    return assoc.binary_screen(common.binary_rows(spark, root), BINARY_FACTORS, "y", "w")


def ordinal_screen(spark: SparkSession, root: str) -> DataFrame:
    """Rate per level, weighted correlation and trend z, max/min ratio and monotonicity per ordinal factor."""
    return assoc.ordinal_screen(common.binary_rows(spark, root), ORDINAL_FACTORS, "y", "w")


def cramers_v_table(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Cramér's V of multi-level answers against the three-class outcome."""
    rows = common.keep_all(spark, root).filter(F.col("final_weight") > 0) \
        .withColumn("w", F.col("final_weight"))
    return assoc.cramers_v(rows, MULTI_LEVEL_FACTORS, "diabetes", "w")


def cliffs_delta(spark: SparkSession, root: str) -> DataFrame:
    """Exact Cliff's delta of BMI between people with diabetes and without, per wave."""
    cur = common.current(spark, root)
    rows = cur.select("wave", "bmi_x100", F.when(F.col("diabetes_code") == 1, "a")
                      .when(F.col("diabetes_code").isin(2, 3), "b").alias("grp"))
    return assoc.cliffs_delta(rows, ["wave"], "bmi_x100", "grp")


def extract_vs_source_screen(spark: SparkSession, root: str) -> DataFrame:
    """Exposure and odds ratios in the unweighted extract against the weighted full source."""
    ext = common.extract(spark, root).filter(F.col("diabetes").isin(0, 2)) \
        .withColumn("y", (F.col("diabetes") == 2).cast("int"))
    a = assoc.binary_screen(ext, BINARY_FACTORS, "y", None).select(
        "variable", F.col("exposed").alias("exposed_extract"), F.col("odds_ratio").alias("or_extract"))
    b = assoc.binary_screen(common.binary_rows(spark, root), BINARY_FACTORS, "y", "w").select(
        "variable", F.col("exposed").alias("exposed_source"), F.col("odds_ratio").alias("or_source"))
    j = a.join(b, "variable", "full")
    return j.select("variable", "exposed_extract", "exposed_source",
                    (F.col("exposed_extract") - F.col("exposed_source")).alias("exposure_gap"),
                    "or_extract", "or_source",
                    ((F.col("or_extract") / F.col("or_source") - 1) * 100).alias("or_gap_pct"))


def _binary_sql(source: str, weight: str, outcome: str = "y") -> str:
    parts = []
    for v in BINARY_FACTORS:
        parts.append(f"""
  SELECT '{v}' AS variable, count(*) AS n, sum({weight}) AS sw, sum({weight} * {weight}) AS sw2,
    sum(CASE WHEN {v} = 1 AND {outcome} = 1 THEN {weight} ELSE 0 END) AS a,
    sum(CASE WHEN {v} = 1 AND {outcome} = 0 THEN {weight} ELSE 0 END) AS b,
    sum(CASE WHEN {v} = 0 AND {outcome} = 1 THEN {weight} ELSE 0 END) AS c,
    sum(CASE WHEN {v} = 0 AND {outcome} = 0 THEN {weight} ELSE 0 END) AS d
  FROM {source} WHERE {v} IS NOT NULL""")
    return " UNION ALL ".join(parts)


_SCREEN_FROM_CELLS = """
scaled AS (
  SELECT *, sw * sw / sw2 AS n_eff, (sw * sw / sw2) / sw AS k FROM cells
)
SELECT variable, CAST(n AS BIGINT) AS n, n_eff, (a + b) / sw AS exposed,
  a / nullif(a + b, 0) AS rate_exposed, c / nullif(c + d, 0) AS rate_unexposed,
  (a / nullif(a + b, 0)) / nullif(c / nullif(c + d, 0), 0) AS risk_ratio,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN a * d / (b * c) END AS odds_ratio,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    exp(ln(a * d / (b * c)) - 1.959964 * sqrt(1 / (a * k) + 1 / (b * k) + 1 / (c * k) + 1 / (d * k))) END AS lo,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    exp(ln(a * d / (b * c)) + 1.959964 * sqrt(1 / (a * k) + 1 / (b * k) + 1 / (c * k) + 1 / (d * k))) END AS hi,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    sqrt(((a * d - b * c) * k * k) ^ 2 / (((a + b) * k) * ((c + d) * k) * ((a + c) * k) * ((b + d) * k))) END AS v,
  CASE WHEN NOT (a > 0 AND b > 0 AND c > 0 AND d > 0) THEN NULL
    WHEN sqrt(((a * d - b * c) * k * k) ^ 2 / (((a + b) * k) * ((c + d) * k) * ((a + c) * k) * ((b + d) * k))) < 0.1 THEN 'negligible'
    WHEN sqrt(((a * d - b * c) * k * k) ^ 2 / (((a + b) * k) * ((c + d) * k) * ((a + c) * k) * ((b + d) * k))) < 0.3 THEN 'small'
    WHEN sqrt(((a * d - b * c) * k * k) ^ 2 / (((a + b) * k) * ((c + d) * k) * ((a + c) * k) * ((b + d) * k))) < 0.5 THEN 'medium'
    ELSE 'large' END AS v_class
FROM scaled"""

BINARY_SCREEN_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE}, {BINARY_ROWS_CTE},
cells AS ({_binary_sql('bin', 'w')}),
{_SCREEN_FROM_CELLS}
"""

ORDINAL_SCREEN_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE}, {BINARY_ROWS_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, {v} AS x, y, w FROM bin WHERE {v} IS NOT NULL"
                      for v in ORDINAL_FACTORS)}
),
lv AS (SELECT variable, x, sum(w * y) / sum(w) AS rate FROM long GROUP BY variable, x),
lvo AS (
  SELECT variable, x, rate,
    lag(rate) OVER (PARTITION BY variable ORDER BY x) AS prev FROM lv
),
mono AS (
  SELECT variable, list(x ORDER BY x) AS levels, list(rate ORDER BY x) AS rates,
    coalesce(bool_and(prev IS NULL OR rate >= prev), true) OR coalesce(bool_and(prev IS NULL OR rate <= prev), true) AS monotone,
    CASE WHEN min(rate) > 0 THEN max(rate) / min(rate) END AS ratio
  FROM lvo GROUP BY variable
),
mom AS (
  SELECT variable, sum(w) AS sw, sum(w * w) AS sw2, sum(w * x) AS sx, sum(w * x * x) AS sxx,
    sum(w * y) AS sy, sum(w * x * y) AS sxy FROM long GROUP BY variable
)
SELECT m.variable, levels, rates,
  (sw * sxy - sx * sy) / sqrt((sw * sxx - sx * sx) * (sw * sy - sy * sy)) AS r,
  sw * sw / sw2 AS n_eff,
  (sw * sxy - sx * sy) / sqrt((sw * sxx - sx * sx) * (sw * sy - sy * sy)) * sqrt(greatest(sw * sw / sw2 - 1, 1)) AS z,
  ratio, monotone
FROM mom m JOIN mono USING (variable)
"""

CRAMERS_V_TABLE_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, {v} AS x, diabetes AS cls, final_weight AS w FROM keep_all "
                      f"WHERE final_weight > 0 AND {v} IS NOT NULL AND diabetes IS NOT NULL"
                      for v in MULTI_LEVEL_FACTORS)}
),
cells AS (SELECT variable, x, cls, sum(w) AS o, sum(w * w) AS o2 FROM long GROUP BY variable, x, cls),
tot AS (
  SELECT variable, count(DISTINCT x) AS r, count(DISTINCT cls) AS c, count(*) AS n_cells,
    min(o) AS min_o, sum(o) AS sw, sum(o2) AS sw2 FROM cells GROUP BY variable
),
rt AS (SELECT variable, x, sum(o) AS rs FROM cells GROUP BY variable, x),
ct AS (SELECT variable, cls, sum(o) AS cs FROM cells GROUP BY variable, cls),
chi AS (
  SELECT c.variable, sum((o - rs * cs / sw) ^ 2 / (rs * cs / sw)) AS chi_raw
  FROM cells c JOIN rt USING (variable, x) JOIN ct USING (variable, cls) JOIN tot USING (variable)
  GROUP BY c.variable
),
res AS (
  SELECT variable, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c, sw * sw / sw2 AS n_eff,
    CASE WHEN n_cells = r * c AND min_o > 0 THEN chi_raw * (sw * sw / sw2) / sw END AS chi2
  FROM tot JOIN chi USING (variable)
)
SELECT variable, r, c, n_eff, chi2,
  CASE WHEN least(r, c) > 1 THEN sqrt(chi2 / (n_eff * (least(r, c) - 1))) END AS v,
  CASE WHEN chi2 IS NULL OR least(r, c) <= 1 THEN NULL
    WHEN sqrt(chi2 / (n_eff * (least(r, c) - 1))) < 0.1 THEN 'negligible'
    WHEN sqrt(chi2 / (n_eff * (least(r, c) - 1))) < 0.3 THEN 'small'
    WHEN sqrt(chi2 / (n_eff * (least(r, c) - 1))) < 0.5 THEN 'medium' ELSE 'large' END AS v_class
FROM res
"""

CLIFFS_DELTA_SQL = f"""
WITH {CURRENT_CTE},
g AS (
  SELECT wave, bmi_x100 AS v, CASE WHEN diabetes_code = 1 THEN 'a' ELSE 'b' END AS grp
  FROM cur WHERE diabetes_code IN (1, 2, 3) AND bmi_x100 IS NOT NULL
),
cnt AS (
  SELECT wave, v, count(*) FILTER (WHERE grp = 'a') AS na, count(*) FILTER (WHERE grp = 'b') AS nb
  FROM g GROUP BY wave, v
),
cum AS (
  SELECT *, sum(nb) OVER (PARTITION BY wave ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnb,
    sum(nb) OVER (PARTITION BY wave) AS tnb FROM cnt
)
SELECT wave, CAST(sum(na) AS BIGINT) AS n_a, CAST(sum(nb) AS BIGINT) AS n_b,
  CASE WHEN sum(na) > 0 AND sum(nb) > 0 THEN
    (sum(na * (cnb - nb)) - sum(na * (tnb - cnb))) / (sum(na) * sum(nb)) END AS delta
FROM cum GROUP BY wave
"""

EXTRACT_VS_SOURCE_SCREEN_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE}, {BINARY_ROWS_CTE}, {EXTRACT_CTE},
ext AS (SELECT *, CASE WHEN diabetes = 2 THEN 1 ELSE 0 END AS y, 1.0 AS w FROM extract WHERE diabetes IN (0, 2)),
ce AS ({_binary_sql('ext', 'w')}),
cs AS ({_binary_sql('bin', 'w')}),
oe AS (SELECT variable, (a + b) / sw AS ex, CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN a * d / (b * c) END AS o FROM ce),
os AS (SELECT variable, (a + b) / sw AS ex, CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN a * d / (b * c) END AS o FROM cs)
SELECT variable, oe.ex AS exposed_extract, os.ex AS exposed_source, oe.ex - os.ex AS exposure_gap,
  oe.o AS or_extract, os.o AS or_source, (oe.o / os.o - 1) * 100 AS or_gap_pct
FROM oe FULL JOIN os USING (variable)
"""
