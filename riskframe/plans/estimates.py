"""Population estimates from the weighted survey: design effects, prevalences, SEs, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import codes
from riskframe.operators import survey
from riskframe.operators.ordered import exact_quantiles
from riskframe.plans import common
from riskframe.plans.sql_common import CURRENT_CTE, EXTRACT_CTE, KEEP_ALL_CTE, WEIGHTED_CTE
from riskframe.sources.tables import read_table

Z95 = 1.959964


def _positive_weight(spark, root):
    return common.current(spark, root).filter(F.col("final_weight") > 0).withColumn("w", F.col("final_weight"))


def kish_design(spark: SparkSession, root: str) -> DataFrame:
    """Kish effective sample size and design effect of the weights, per wave and overall."""
    return survey.kish(_positive_weight(spark, root), ["wave"], "w", total_row=True)


def paired_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Class shares per wave, plain and weighted, with a Kish-adjusted interval for the weighted share."""
    rows = _positive_weight(spark, root).select("wave", "w", codes.three_class().alias("class")) \
        .filter(F.col("class").isNotNull())
    cells = rows.groupBy("wave", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"),
                                              F.sum(F.col("w") * F.col("w")).alias("sw2"))
    wave = Window.partitionBy("wave")
    tot_n, tot_w, tot_w2 = F.sum("n").over(wave), F.sum("sw").over(wave), F.sum("sw2").over(wave)
    n_eff = tot_w * tot_w / tot_w2
    share = F.col("sw") / tot_w
    half = Z95 * F.sqrt(share * (1 - share) / n_eff)
    return cells.select("wave", "class", "n", (F.col("n") / tot_n).alias("share"), share.alias("w_share"),
                        (share - half).alias("lo"), (share + half).alias("hi"))


BMI_BANDS = [(1850, "underweight"), (2500, "normal"), (3000, "overweight"), (3500, "obese_1"),
             (4000, "obese_2")]


def bmi_band(col: str = "bmi_x100"):
    """Left-closed BMI band from the hundredths code (exact comparisons)."""
    expr = None
    for upper, label in BMI_BANDS:
        expr = F.when(F.col(col) < upper, label) if expr is None else expr.when(F.col(col) < upper, label)
    return F.when(F.col(col).isNull(), None).otherwise(expr.otherwise("obese_3"))


def prevalence_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Weighted diabetes prevalence by BMI band and wave."""
    rows = common.weighted_outcomes(spark, root).filter(F.col("bmi_x100").isNotNull()) \
        .withColumn("band", bmi_band())
    return rows.groupBy("wave", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("sum_w"),
                                            (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("prevalence"))


def weighted_means(spark: SparkSession, root: str) -> DataFrame:
    """Plain and weighted mean BMI per outcome class and wave, on rows with BMI present."""
    rows = common.weighted_outcomes(spark, root).withColumn("x", codes.bmi_value())
    wx = F.when(F.col("x").isNotNull(), F.col("w"))
    return rows.groupBy("wave", "y").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                         F.try_divide(F.sum(wx * F.col("x")), F.sum(wx)).alias("w_mean"))


def taylor_se(spark: SparkSession, root: str) -> DataFrame:
    """Design-based SE of weighted prevalence per wave beside simple-random and Kish SEs."""
    est = survey.taylor_se(common.weighted_outcomes(spark, root), ["wave"])
    p = F.col("p")
    n_eff = F.col("sum_w") * F.col("sum_w") / F.col("sum_w2")
    se_srs = F.sqrt(p * (1 - p) / F.col("n"))
    return est.select("wave", "n", "p", "se_design", se_srs.alias("se_srs"),
                      F.sqrt(p * (1 - p) / n_eff).alias("se_kish"),
                      F.pow(F.try_divide(F.col("se_design"), se_srs), 2).alias("deff_design"),
                      (F.col("n") / n_eff).alias("deff_kish"))


def state_prevalence_from(current: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    rows = (current.filter(F.col("final_weight") > 0)
            .select("wave", "state_code", "stratum", "psu", F.col("final_weight").alias("w"),
                    codes.binary_outcome().alias("y")).filter(F.col("y").isNotNull()))
    est = survey.taylor_se(rows, ["wave", "state_code"])
    n_eff = F.col("sum_w") * F.col("sum_w") / F.col("sum_w2")
    names = jurisdictions.select("state_code", "state_name")
    # One row per jurisdiction: a small fixed table.
    return est.join(F.broadcast(names), "state_code", "left").select(
        "wave", "state_code", "state_name", "n", "p", "se_design", n_eff.alias("n_eff"),
        (F.col("p") - Z95 * F.col("se_design")).alias("lo"), (F.col("p") + Z95 * F.col("se_design")).alias("hi"))


def state_prevalence_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Weighted prevalence per jurisdiction and wave with design-based SE, Kish size and 95% interval."""
    return state_prevalence_from(common.current(spark, root), read_table(spark, root, "jurisdictions"))


def bias_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Bias of the unweighted complete-case extract split into exclusion and weighting parts."""
    rows = common.with_exclusion(_positive_weight(spark, root)) \
        .withColumn("y", codes.binary_outcome()).filter(F.col("y").isNotNull())
    kept = F.col("excluded_at").isNull()
    wk = F.when(kept, F.col("w"))
    agg = rows.groupBy("wave").agg(
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("full_w"),
        F.try_divide(F.sum(wk * F.col("y")), F.sum(wk)).alias("kept_w"),
        F.avg(F.when(kept, F.col("y"))).alias("kept_u"))
    return agg.select("wave", "full_w", "kept_w", "kept_u",
                      (F.col("kept_w") - F.col("full_w")).alias("exclusion_bias"),
                      (F.col("kept_u") - F.col("kept_w")).alias("weighting_bias"),
                      (F.col("kept_u") - F.col("full_w")).alias("total_bias"))


def profile_variables() -> dict:
    return {
    "age_band": F.when(F.col("age_band").between(1, 13), F.col("age_band")),
    "bmi": codes.bmi_value(),
    "income_code": F.when(F.col("income_code").between(1, 8), F.col("income_code")),
    "gen_health_code": F.when(F.col("gen_health_code").between(1, 5), F.col("gen_health_code")),
    "physical_days": F.when(F.col("physical_days") == 88, 0)
                      .when(F.col("physical_days").between(1, 30), F.col("physical_days")),
    }


def cohort_profile(spark: SparkSession, root: str) -> DataFrame:
    """Means and medians of key measures for kept against excluded records."""
    rows = common.with_exclusion(common.current(spark, root))
    cohort = F.when(F.col("excluded_at").isNull(), "kept").otherwise("excluded")
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("variable"), v.cast("double").alias("x"))
                                for k, v in profile_variables().items()]))
    long = rows.select(cohort.alias("cohort"), stack.alias("s")).select("cohort", "s.variable", "s.x") \
        .filter(F.col("x").isNotNull())
    stats = long.groupBy("variable", "cohort").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    med = exact_quantiles(long, ["variable", "cohort"], "x", [0.5]).select(
        "variable", "cohort", F.col("quantile").alias("median"))
    both = stats.join(med, ["variable", "cohort"], "left")
    wide = both.groupBy("variable").agg(
        *[F.max(F.when(F.col("cohort") == c, F.col(m))).alias(f"{m}_{c}")
          for c in ("kept", "excluded") for m in ("n", "mean", "median")])
    return wide.select("variable", F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"),
                       F.coalesce("n_excluded", F.lit(0)).cast("bigint").alias("n_excluded"),
                       "mean_kept", "mean_excluded", "median_kept", "median_excluded",
                       (F.col("mean_kept") - F.col("mean_excluded")).alias("diff"))


def direct_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Age-standardized weighted diabetes rate per jurisdiction, whole population as reference."""
    rows = common.weighted_outcomes(spark, root).filter(F.col("age_band").between(1, 13))
    return survey.direct_standardization(rows, "state_code", "age_band", list(range(1, 14)))


def median_of_jurisdictions(spark: SparkSession, root: str) -> DataFrame:
    """Spread of weighted jurisdiction rates per wave beside the pooled rate."""
    rows = common.weighted_outcomes(spark, root)
    rates = survey.weighted_rate(rows, ["wave", "state_code"])
    med = exact_quantiles(rates, ["wave"], "rate", [0.5]).select("wave", F.col("quantile").alias("median_rate"))
    pooled = rows.groupBy("wave").agg((F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("pooled"))
    spread = rates.groupBy("wave").agg(F.count(F.lit(1)).alias("states"), F.avg("rate").alias("mean_rate"),
                                       F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    return spread.join(med, "wave").join(pooled, "wave").select(
        "wave", "states", "median_rate", "mean_rate", "min_rate", "max_rate", "pooled")


def selection_diagnostics(spark: SparkSession, root: str, x: str = "chol_high_code",
                          other: str = "chol_check_code") -> DataFrame:
    """Distribution of ``other`` where ``x`` is missing versus answered (skip patterns)."""
    rows = _positive_weight(spark, root).select(F.col(x).isNull().alias("x_missing"),
                                                F.col(other).alias("level"), "w")
    cells = rows.groupBy("x_missing", "level").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"))
    return cells.select("x_missing", "level", "n",
                        (F.col("sw") / F.sum("sw").over(Window.partitionBy("x_missing"))).alias("w_share"))


def label_shift(spark: SparkSession, root: str) -> DataFrame:
    """Plain and weighted prevalence per wave and its relative change from the previous wave."""
    rows = common.keep_all(spark, root).filter(F.col("diabetes").isin(0, 1, 2)) \
        .withColumn("y", (F.col("diabetes") == 2).cast("int"))
    wpos = F.when(F.col("final_weight") > 0, F.col("final_weight"))
    agg = rows.groupBy("wave").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("prevalence"),
                                   F.try_divide(F.sum(wpos * F.col("y")), F.sum(wpos)).alias("w_prevalence"))
    prev = F.lag("w_prevalence").over(Window.orderBy("wave"))
    return agg.select("wave", "n", "prevalence", "w_prevalence", (F.col("w_prevalence") / prev - 1).alias("change"))


def covariate_shift(spark: SparkSession, root: str, old: int = 2015, new: int = 2016) -> DataFrame:
    """Mean per wave and standardized difference per recoded feature, ranked by size."""
    rows = common.keep_all(spark, root).filter(F.col("wave").isin(old, new))
    feats = codes.FEATURE_COLUMNS
    aggs = []
    for v in feats:
        for tag, wv in (("old", old), ("new", new)):
            x = F.when(F.col("wave") == wv, F.col(v).cast("double"))
            aggs += [F.avg(x).alias(f"m{tag}__{v}"), F.var_samp(x).alias(f"v{tag}__{v}")]
    wide = rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.struct(
        F.lit(v).alias("variable"), F.col(f"mold__{v}").alias("mean_old"), F.col(f"mnew__{v}").alias("mean_new"),
        F.sqrt((F.col(f"vold__{v}") + F.col(f"vnew__{v}")) / 2).alias("sd")) for v in feats])).alias("r")).select("r.*")
    long = long.withColumn("smd", F.when(F.col("sd") > 0, (F.col("mean_new") - F.col("mean_old")) / F.col("sd")))
    rank = F.row_number().over(Window.orderBy(F.abs("smd").desc_nulls_last(), "variable"))
    return long.withColumn("rank", rank.cast("int"))


def policy_panel_from(current: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """State x wave x income-stratum outcome cells for the coverage-expansion comparison."""
    arms = jurisdictions.select("state_code", F.when(F.col("expansion_year") == 2014, "treated")
                                .when(F.col("expansion_year").isNull(), "control").alias("arm"))
    rows = current.filter(F.col("final_weight") > 0).withColumn(
        "stratum", F.when(F.col("income_code").between(1, 3), "low").when(F.col("income_code").between(6, 8), "high"))
    rows = rows.filter(F.col("stratum").isNotNull())
    # One row per jurisdiction: broadcast; late adopters have a null arm and drop out.
    rows = rows.join(F.broadcast(arms), "state_code", "inner").filter(F.col("arm").isNotNull())
    w = F.col("final_weight")

    def share(code, yes, valid):
        ok = F.col(code).isin(list(valid))
        return F.try_divide(F.sum(F.when(ok & (F.col(code) == yes), w).otherwise(0.0)), F.sum(F.when(ok, w)))
    return rows.groupBy("state_code", "wave", "stratum").agg(
        F.first("arm").alias("arm"), F.count(F.lit(1)).alias("n"), F.sum(w).alias("sum_w"),
        share("insured_code", 1, (1, 2)).alias("insured"), share("screened_code", 1, (1, 2)).alias("screened"),
        share("diabetes_code", 1, (1, 2, 3)).alias("diagnosed"))


def policy_panel(spark: SparkSession, root: str) -> DataFrame:
    return policy_panel_from(common.current(spark, root), read_table(spark, root, "jurisdictions"))


def write_policy_panel(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the panel that the policy regressions start from."""
    policy_panel(spark, root).write.mode("overwrite").parquet(out_dir)


KISH_DESIGN_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT wave, final_weight AS w FROM cur WHERE final_weight > 0),
g AS (
  SELECT wave, count(*) AS n, sum(w) AS sum_w, sum(w * w) AS sum_w2 FROM r GROUP BY wave
  UNION ALL SELECT NULL, count(*), sum(w), sum(w * w) FROM r
)
SELECT wave, CAST(n AS BIGINT) AS n, sum_w, sum_w2, sum_w * sum_w / sum_w2 AS n_eff,
  n / (sum_w * sum_w / sum_w2) AS deff, sqrt(n / (sum_w * sum_w / sum_w2)) AS ci_factor FROM g
"""

PAIRED_PREVALENCE_SQL = f"""
WITH {CURRENT_CTE},
r AS (
  SELECT wave, final_weight AS w,
    CASE WHEN diabetes_code IN (2, 3) THEN 0 WHEN diabetes_code = 4 THEN 1 WHEN diabetes_code = 1 THEN 2 END AS class
  FROM cur WHERE final_weight > 0
),
k AS (SELECT * FROM r WHERE class IS NOT NULL),
t AS (SELECT wave, count(*) AS tn, sum(w) AS tw, sum(w) * sum(w) / sum(w * w) AS n_eff FROM k GROUP BY wave),
c AS (SELECT wave, class, count(*) AS n, sum(w) AS sw FROM k GROUP BY wave, class)
SELECT wave, class, CAST(n AS BIGINT) AS n, n / tn AS share, sw / tw AS w_share,
  sw / tw - 1.959964 * sqrt((sw / tw) * (1 - sw / tw) / n_eff) AS lo,
  sw / tw + 1.959964 * sqrt((sw / tw) * (1 - sw / tw) / n_eff) AS hi
FROM c JOIN t USING (wave)
"""

PREVALENCE_BY_BAND_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE}
SELECT wave,
  CASE WHEN bmi_x100 < 1850 THEN 'underweight' WHEN bmi_x100 < 2500 THEN 'normal'
       WHEN bmi_x100 < 3000 THEN 'overweight' WHEN bmi_x100 < 3500 THEN 'obese_1'
       WHEN bmi_x100 < 4000 THEN 'obese_2' ELSE 'obese_3' END AS band,
  CAST(count(*) AS BIGINT) AS n, sum(w) AS sum_w, sum(w * y) / sum(w) AS prevalence
FROM wy WHERE bmi_x100 IS NOT NULL GROUP BY ALL
"""

WEIGHTED_MEANS_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE}
SELECT wave, y, CAST(count(bmi_x100) AS BIGINT) AS n, avg(bmi_x100 / 100.0) AS mean,
  sum(CASE WHEN bmi_x100 IS NOT NULL THEN w * bmi_x100 / 100.0 END)
    / sum(CASE WHEN bmi_x100 IS NOT NULL THEN w END) AS w_mean
FROM wy GROUP BY wave, y
"""

_TAYLOR_BODY = """
tot AS (SELECT {keys}, sum(w) AS W, sum(w * y) / sum(w) AS p, count(*) AS n, sum(w * w) AS sw2 FROM wy GROUP BY {keys}),
psu_z AS (
  SELECT {keys_wy}, wy.stratum, wy.psu, sum(wy.w * (wy.y - tot.p)) / any_value(tot.W) AS z
  FROM wy JOIN tot USING ({keys}) GROUP BY {keys_wy}, wy.stratum, wy.psu
),
st AS (
  SELECT {keys}, stratum, count(*) AS nh, avg(z) AS zbar FROM psu_z GROUP BY {keys}, stratum
),
v AS (
  SELECT {keys_pz}, sum(CASE WHEN st.nh > 1 THEN st.nh / (st.nh - 1.0) * (psu_z.z - st.zbar) ^ 2 ELSE 0 END) AS var
  FROM psu_z JOIN st USING ({keys}, stratum) GROUP BY {keys_pz}
)"""


def _taylor(keys):
    ks = ", ".join(keys)
    return _TAYLOR_BODY.format(keys=ks, keys_wy=", ".join(f"wy.{k}" for k in keys),
                               keys_pz=", ".join(f"psu_z.{k}" for k in keys))


TAYLOR_SE_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE}, {_taylor(['wave'])}
SELECT wave, CAST(n AS BIGINT) AS n, p, sqrt(var) AS se_design, sqrt(p * (1 - p) / n) AS se_srs,
  sqrt(p * (1 - p) / (W * W / sw2)) AS se_kish, (sqrt(var) / sqrt(p * (1 - p) / n)) ^ 2 AS deff_design,
  n / (W * W / sw2) AS deff_kish
FROM tot JOIN v USING (wave)
"""

STATE_PREVALENCE_ESTIMATES_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE}, {_taylor(['wave', 'state_code'])}
SELECT wave, state_code, j.state_name, CAST(n AS BIGINT) AS n, p, sqrt(var) AS se_design, W * W / sw2 AS n_eff,
  p - 1.959964 * sqrt(var) AS lo, p + 1.959964 * sqrt(var) AS hi
FROM tot JOIN v USING (wave, state_code) LEFT JOIN jurisdictions j USING (state_code)
"""

BIAS_DECOMPOSITION_SQL = f"""
WITH {CURRENT_CTE}, {EXTRACT_CTE},
r AS (
  SELECT wave, final_weight AS w, CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS y, excluded_at IS NULL AS kept
  FROM stepped WHERE final_weight > 0 AND diabetes_code IN (1, 2, 3)
),
a AS (
  SELECT wave, sum(w * y) / sum(w) AS full_w,
    sum(w * y) FILTER (WHERE kept) / sum(w) FILTER (WHERE kept) AS kept_w,
    avg(y) FILTER (WHERE kept) AS kept_u FROM r GROUP BY wave
)
SELECT wave, full_w, kept_w, kept_u, kept_w - full_w AS exclusion_bias, kept_u - kept_w AS weighting_bias,
  kept_u - full_w AS total_bias FROM a
"""

COHORT_PROFILE_SQL = f"""
WITH {CURRENT_CTE}, {EXTRACT_CTE},
r AS (SELECT CASE WHEN excluded_at IS NULL THEN 'kept' ELSE 'excluded' END AS cohort, * FROM stepped),
long AS (
  SELECT cohort, 'age_band' AS variable, CASE WHEN age_band BETWEEN 1 AND 13 THEN age_band END::DOUBLE AS x FROM r
  UNION ALL SELECT cohort, 'bmi', bmi_x100 / 100.0 FROM r
  UNION ALL SELECT cohort, 'income_code', CASE WHEN income_code BETWEEN 1 AND 8 THEN income_code END::DOUBLE FROM r
  UNION ALL SELECT cohort, 'gen_health_code', CASE WHEN gen_health_code BETWEEN 1 AND 5 THEN gen_health_code END::DOUBLE FROM r
  UNION ALL SELECT cohort, 'physical_days', CASE WHEN physical_days = 88 THEN 0 WHEN physical_days BETWEEN 1 AND 30 THEN physical_days END::DOUBLE FROM r
),
s AS (SELECT variable, cohort, count(x) AS n, avg(x) AS m, quantile_cont(x, 0.5) AS med FROM long GROUP BY variable, cohort)
SELECT variable,
  CAST(coalesce(max(n) FILTER (WHERE cohort = 'kept'), 0) AS BIGINT) AS n_kept,
  CAST(coalesce(max(n) FILTER (WHERE cohort = 'excluded'), 0) AS BIGINT) AS n_excluded,
  max(m) FILTER (WHERE cohort = 'kept') AS mean_kept, max(m) FILTER (WHERE cohort = 'excluded') AS mean_excluded,
  max(med) FILTER (WHERE cohort = 'kept') AS median_kept, max(med) FILTER (WHERE cohort = 'excluded') AS median_excluded,
  max(m) FILTER (WHERE cohort = 'kept') - max(m) FILTER (WHERE cohort = 'excluded') AS diff
FROM s GROUP BY variable
"""

DIRECT_STANDARDIZATION_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE},
r AS (SELECT * FROM wy WHERE age_band BETWEEN 1 AND 13),
mix AS (SELECT age_band, sum(w) / (SELECT sum(w) FROM r) AS s FROM r GROUP BY age_band),
cell AS (SELECT state_code, age_band, sum(w * y) / sum(w) AS ra FROM r GROUP BY state_code, age_band),
std AS (
  SELECT state_code, CASE WHEN count(*) = 13 THEN sum(s * ra) END AS standardized
  FROM cell JOIN mix USING (age_band) GROUP BY state_code
)
SELECT state_code, CAST(count(*) AS BIGINT) AS n, sum(w * y) / sum(w) AS crude, any_value(standardized) AS standardized
FROM r JOIN std USING (state_code) GROUP BY state_code
"""

MEDIAN_OF_JURISDICTIONS_SQL = f"""
WITH {CURRENT_CTE}, {WEIGHTED_CTE},
rates AS (SELECT wave, state_code, sum(w * y) / sum(w) AS rate FROM wy GROUP BY wave, state_code),
s AS (
  SELECT wave, count(*) AS states, quantile_cont(rate, 0.5) AS median_rate, avg(rate) AS mean_rate,
    min(rate) AS min_rate, max(rate) AS max_rate FROM rates GROUP BY wave
),
p AS (SELECT wave, sum(w * y) / sum(w) AS pooled FROM wy GROUP BY wave)
SELECT wave, CAST(states AS BIGINT) AS states, median_rate, mean_rate, min_rate, max_rate, pooled
FROM s JOIN p USING (wave)
"""

SELECTION_DIAGNOSTICS_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT chol_high_code IS NULL AS x_missing, chol_check_code AS level, final_weight AS w FROM cur WHERE final_weight > 0)
SELECT x_missing, level, CAST(count(*) AS BIGINT) AS n,
  sum(w) / sum(sum(w)) OVER (PARTITION BY x_missing) AS w_share
FROM r GROUP BY x_missing, level
"""

LABEL_SHIFT_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE},
a AS (
  SELECT wave, count(*) AS n, avg(CASE WHEN diabetes = 2 THEN 1.0 ELSE 0.0 END) AS prevalence,
    sum(CASE WHEN diabetes = 2 THEN final_weight ELSE 0 END) FILTER (WHERE final_weight > 0)
      / sum(final_weight) FILTER (WHERE final_weight > 0) AS w_prevalence
  FROM keep_all WHERE diabetes IN (0, 1, 2) GROUP BY wave
)
SELECT wave, CAST(n AS BIGINT) AS n, prevalence, w_prevalence,
  w_prevalence / lag(w_prevalence) OVER (ORDER BY wave) - 1 AS change FROM a
"""

_FEATS = codes.FEATURE_COLUMNS

COVARIATE_SHIFT_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS variable, wave, {v}::DOUBLE AS x FROM keep_all WHERE wave IN (2015, 2016) AND {v} IS NOT NULL" for v in _FEATS)}
),
s AS (
  SELECT variable, avg(x) FILTER (WHERE wave = 2015) AS mean_old, avg(x) FILTER (WHERE wave = 2016) AS mean_new,
    sqrt((var_samp(x) FILTER (WHERE wave = 2015) + var_samp(x) FILTER (WHERE wave = 2016)) / 2) AS sd
  FROM long GROUP BY variable
),
d AS (SELECT *, CASE WHEN sd > 0 THEN (mean_new - mean_old) / sd END AS smd FROM s)
SELECT variable, mean_old, mean_new, sd, smd,
  CAST(row_number() OVER (ORDER BY abs(smd) DESC NULLS LAST, variable) AS INTEGER) AS rank FROM d
"""

POLICY_PANEL_SQL = f"""
WITH {CURRENT_CTE},
r AS (
  SELECT cur.*, CASE WHEN j.expansion_year = 2014 THEN 'treated' WHEN j.expansion_year IS NULL THEN 'control' END AS arm,
    CASE WHEN income_code BETWEEN 1 AND 3 THEN 'low' WHEN income_code BETWEEN 6 AND 8 THEN 'high' END AS stratum_
  FROM cur JOIN jurisdictions j USING (state_code) WHERE final_weight > 0
)
SELECT state_code, wave, stratum_ AS stratum, any_value(arm) AS arm, CAST(count(*) AS BIGINT) AS n,
  sum(final_weight) AS sum_w,
  sum(CASE WHEN insured_code = 1 THEN final_weight ELSE 0 END) FILTER (WHERE insured_code IN (1, 2))
    / sum(final_weight) FILTER (WHERE insured_code IN (1, 2)) AS insured,
  sum(CASE WHEN screened_code = 1 THEN final_weight ELSE 0 END) FILTER (WHERE screened_code IN (1, 2))
    / sum(final_weight) FILTER (WHERE screened_code IN (1, 2)) AS screened,
  sum(CASE WHEN diabetes_code = 1 THEN final_weight ELSE 0 END) FILTER (WHERE diabetes_code IN (1, 2, 3))
    / sum(final_weight) FILTER (WHERE diabetes_code IN (1, 2, 3)) AS diagnosed
FROM r WHERE arm IS NOT NULL AND stratum_ IS NOT NULL
GROUP BY state_code, wave, stratum_
"""
