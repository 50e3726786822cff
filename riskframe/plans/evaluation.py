"""Evaluation of the fixed screening score: discrimination, calibration, conformal sets, decisions, fairness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import codes
from riskframe.functions.scores import SCREENING_RULE_BMI, rule_points, screening_score
from riskframe.operators import decision, fairness
from riskframe.operators import evaluation as ev
from riskframe.operators.ordered import exact_quantiles, first_crossing
from riskframe.plans import common
from riskframe.plans.sql_common import CURRENT_CTE, SCORED_CTE
from riskframe.session import saved

PRICES = [25.0, 32.0, 40.0]
COVERAGE_TARGETS = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50, 0.75, 1.0]
CONFORMAL_ALPHAS = [0.05, 0.10, 0.20]
RECALL_TARGETS = [0.7, 0.8, 0.9]


def _hist_by_wave(spark, root):
    return ev.with_total(ev.histogram(common.scored(spark, root), ["wave"]), "wave")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the screening score per wave and overall (wave null)."""
    return ev.auc_from_histogram(_hist_by_wave(spark, root), ["wave"])


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise average precision and its gain over prevalence, per wave and overall."""
    return ev.ap_from_histogram(_hist_by_wave(spark, root), ["wave"])


def recall_at_specificity(spark: SparkSession, root: str) -> DataFrame:
    """Recall at 90% and 95% specificity with the threshold and the specificity achieved."""
    return ev.recall_at_specificity(ev.histogram(common.scored(spark, root), []), [], [0.9, 0.95])


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed rate per decile bin of the score."""
    return ev.calibration_from_histogram(ev.histogram(common.scored(spark, root), []), [])


def metric_panel(spark: SparkSession, root: str) -> DataFrame:
    """AP, gain, AUC, recall at 90/95% specificity, Brier, log loss, ECE, prevalence per wave and overall."""
    return ev.metric_panel(_hist_by_wave(spark, root), ["wave"])


def _split_even(spark, root):
    return common.scored(spark, root).withColumn("calibration", F.col("record_id") % 2 == 0)


def conformal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Class-conditional conformal sets: thresholds, coverage per class and set-size shares per alpha."""
    return ev.conformal_sets(_split_even(spark, root), CONFORMAL_ALPHAS)


def threshold_for_recall(spark: SparkSession, root: str) -> DataFrame:
    """Thresholds aimed at a target recall on calibration rows, evaluated on test rows."""
    return ev.threshold_for_recall(_split_even(spark, root), RECALL_TARGETS)


def high_risk_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Class mix among the top-decile scores, for people tested and not tested for blood sugar."""
    cur = common.current(spark, root)
    rows = cur.select(codes.three_class().alias("class"),
                      F.when(F.col("screened_code") == 1, True).when(F.col("screened_code") == 2, False).alias("tested"),
                      screening_score().alias("p")).dropna()
    q = exact_quantiles(rows, [], "p", [0.9]).select(F.col("quantile").alias("_q"))
    top = rows.crossJoin(F.broadcast(q)).filter(F.col("p") >= F.col("_q"))
    cells = top.groupBy("tested", "class").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    return cells.select("tested", "class", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("tested"))).alias("share"))


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Monotone calibration map of the score: one fitted rate per distinct score."""
    return ev.isotonic_map(common.scored(spark, root)).select("p", "n", "observed", "calibrated")


# ---- decisions and fairness -------------------------------------------------

def _weighted_scored(spark, root, keep=()):
    rows = common.scored(spark, root, keep=("final_weight", *keep))
    return rows.filter(F.col("final_weight") > 0).withColumn("w", F.col("final_weight"))


def net_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Decision curve of the score against screening everyone or no one."""
    return decision.net_benefit(_weighted_scored(spark, root), decision.threshold_grid())


def net_benefit_range(spark: SparkSession, root: str) -> DataFrame:
    """Useful threshold range of the decision curve and the best gain."""
    return decision.useful_range(net_benefit(spark, root))


def nns_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Risk, number needed to screen, cost per case and case share per decile band."""
    return decision.nns_by_band(_weighted_scored(spark, root), PRICES)


def coverage_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cases found, NNS and cost when screening the highest-risk share of the population."""
    return decision.coverage_curve(_weighted_scored(spark, root), COVERAGE_TARGETS, PRICES)


def audit_attributes() -> dict:
    return {
        "sex": F.when(F.col("sex_code") == 1, "male").when(F.col("sex_code") == 2, "female"),
        "age": F.when(F.col("age_band").between(1, 5), "18-44").when(F.col("age_band").between(6, 9), "45-64")
                .when(F.col("age_band").between(10, 13), "65+"),
        "race": F.when(F.col("race_code").between(1, 8), F.col("race_code").cast("string")),
        "income": F.when(F.col("income_code").between(1, 8), F.col("income_code").cast("string")),
    }


AUDIT_KEEP = ("sex_code", "age_band", "race_code", "income_code")


def _audit_rows(spark, root):
    rows = _weighted_scored(spark, root, keep=AUDIT_KEEP).filter(F.col("record_id") % 5 == 0)
    thr = exact_quantiles(rows.filter(F.col("y") == 0), [], "p", [0.9]).select(F.col("quantile").alias("_t"))
    return rows.crossJoin(F.broadcast(thr)).withColumn("selected", F.col("p") >= F.col("_t"))


def group_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weighted rates per group at one global 90%-specificity threshold."""
    return fairness.group_metrics(_audit_rows(spark, root), audit_attributes(), 400)


def disparity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spread of selection, TPR, FPR and calibration gap across groups, and the TPR ratio."""
    return fairness.disparity_summary(group_metrics(spark, root))


def corrected_fairness(spark: SparkSession, root: str, c: float = 0.7) -> DataFrame:
    """The group audit with likely undiagnosed cases counted as partial positives."""
    rows = _audit_rows(spark, root)
    p_y = F.least(F.col("p") / c, F.lit(1.0))
    h = F.least(F.greatest((p_y - F.col("p")) / (1 - F.col("p")), F.lit(0.0)), F.lit(1.0))
    rows = rows.withColumn("_h", F.when(F.col("y") == 1, 1.0).otherwise(h))
    rows = rows.withColumn("_pos", F.col("w") * F.col("_h")).withColumn("_neg", F.col("w") * (1 - F.col("_h")))
    out = fairness.group_metrics(rows, audit_attributes(), 400, pos_weight="_pos", neg_weight="_neg")
    return out.drop("mean_p")


def group_gain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Two scores, each at its own 90%-specificity threshold: recall, selection and calibration per race group."""
    rows = common.scored(spark, root, keep=("race_code", "bmi_x100",
                                            screening_score(SCREENING_RULE_BMI).alias("p2")))
    rows = rows.filter(F.col("bmi_x100").isNotNull())
    test = rows.filter(F.col("record_id") % 5 == 0)
    neg = test.filter(F.col("y") == 0)
    t1 = exact_quantiles(neg, [], "p", [0.9]).select(F.col("quantile").alias("_t1"))
    t2 = exact_quantiles(neg, [], "p2", [0.9]).select(F.col("quantile").alias("_t2"))
    j = test.filter(F.col("race_code").between(1, 8)).crossJoin(F.broadcast(t1)).crossJoin(F.broadcast(t2))
    s1, s2 = (F.col("p") >= F.col("_t1")).cast("double"), (F.col("p2") >= F.col("_t2")).cast("double")
    y = F.col("y")
    agg = j.groupBy(F.col("race_code").cast("int").alias("grp")).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.sum(s1 * y), F.sum(y)).alias("recall_base"),
        F.try_divide(F.sum(s2 * y), F.sum(y)).alias("recall_new"),
        F.avg(s1).alias("sel_base"), F.avg(s2).alias("sel_new"),
        (F.avg("p") - F.avg(y)).alias("gap_base"), (F.avg("p2") - F.avg(y)).alias("gap_new"))
    return agg.filter(F.col("n") >= 500).select(
        "grp", "n", "recall_base", "recall_new", (F.col("recall_new") - F.col("recall_base")).alias("gain"),
        "sel_base", "sel_new", "gap_base", "gap_new")


# ---- label frequency and hidden cases ----------------------------------------

def pu_rows(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Records with s = 1 when diagnosed (code 1), 0 for codes 2, 3, 4, and the score p_s."""
    cur = common.current(spark, root)
    s = F.when(F.col("diabetes_code") == 1, 1).when(F.col("diabetes_code").isin(2, 3, 4), 0)
    return cur.select("record_id", "final_weight", s.alias("s"), screening_score().alias("p_s"), *keep) \
        .filter(F.col("s").isNotNull() & F.col("p_s").isNotNull())


def label_frequency(spark: SparkSession, root: str, quantiles: int = 50) -> DataFrame:
    """Labelled share among the top k_q rows by score, q = 1..50, and its maximum."""
    rows = saved(pu_rows(spark, root).select("record_id", "p_s", F.lit(1.0).alias("_one"), F.col("s").cast("double").alias("_s")))
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    q = spark.range(1, quantiles + 1).select(F.col("id").cast("int").alias("q"))
    cuts = q.crossJoin(F.broadcast(n)).select("q", F.floor(F.col("_n") * F.col("q") / quantiles).alias("k")) \
        .filter(F.col("k") > 0)
    hit = first_crossing(rows, "p_s", "record_id", "_one", ["_s"],
                         cuts.select(F.col("q").alias("cut_id"), F.col("k").cast("double").alias("target")))
    out = hit.select(F.col("cut_id").cast("int").alias("q"), F.col("target").cast("bigint").alias("k"),
                     (F.col("cum__s") / F.col("target")).alias("share"))
    from pyspark.sql import Window
    return out.withColumn("best", F.max("share").over(Window.partitionBy()))


def _u(c: float):
    return F.least(F.greatest(F.lit((1 - c) / c) * F.col("p_s") / F.greatest(1 - F.col("p_s"), F.lit(1e-9)),
                              F.lit(0.0)), F.lit(1.0))


def prevalence_sensitivity(spark: SparkSession, root: str, grid=(0.5, 0.6, 0.7, 0.8, 0.9, 1.0)) -> DataFrame:
    """Weighted labelled, true and hidden prevalence implied by each assumed label frequency."""
    rows = pu_rows(spark, root).filter(F.col("final_weight") > 0).withColumn("w", F.col("final_weight"))
    cs = spark.createDataFrame([(float(c),) for c in grid], "c double")
    j = rows.crossJoin(F.broadcast(cs))
    p_y = F.least(F.col("p_s") / F.col("c"), F.lit(1.0))
    u = F.least(F.greatest((1 - F.col("c")) / F.col("c") * F.col("p_s") / F.greatest(1 - F.col("p_s"), F.lit(1e-9)),
                           F.lit(0.0)), F.lit(1.0))
    w = F.col("w")
    return j.groupBy("c").agg((F.sum(w * F.col("s")) / F.sum(w)).alias("labelled"),
                              (F.sum(w * p_y) / F.sum(w)).alias("true_prev"),
                              (F.sum(F.when(F.col("s") == 0, w * u).otherwise(0.0)) / F.sum(w)).alias("hidden"))


def hidden_positive_weights_from(rows: DataFrame, c: float = 0.7) -> DataFrame:
    h = F.when(F.col("s") == 1, F.lit(1.0)).otherwise(_u(c))
    return rows.select("record_id", F.col("s").cast("int").alias("s"), "p_s", h.alias("h"))


def hidden_positive_weights(spark: SparkSession, root: str, c: float = 0.7) -> DataFrame:
    """Per-person weight of being an undiagnosed case under a constant label frequency c."""
    return hidden_positive_weights_from(pu_rows(spark, root), c)


PROFILE_KEEP = ("age_band", "bmi_x100", "income_code", "insured_code")


def hidden_positive_profile(spark: SparkSession, root: str, c: float = 0.7, k: int = 20000) -> DataFrame:
    """Profile the k unlabelled people most likely to be undiagnosed against labelled people and the rest."""
    rows = pu_rows(spark, root, keep=PROFILE_KEEP).withColumn(
        "d", F.least(F.col("p_s") / c, F.lit(1.0)) - F.col("p_s"))
    unl = rows.filter(F.col("s") == 0).withColumn("_one", F.lit(1.0))
    cut = spark.createDataFrame([(0, float(k))], "cut_id int, target double")
    kth = first_crossing(unl, "d", "record_id", "_one", [], cut).select(
        F.col("score_at").alias("_dk"), F.col("tiebreak_at").alias("_rk"))
    tagged = rows.crossJoin(F.broadcast(kth))
    in_top = (F.col("d") > F.col("_dk")) | ((F.col("d") == F.col("_dk")) & (F.col("record_id") <= F.col("_rk")))
    cohort = F.when(F.col("s") == 1, "labelled").when(in_top, "hidden").otherwise("rest")
    vars_ = {
        "age_band": F.col("age_band").cast("double"),
        "bmi": codes.bmi_value(),
        "income_code": F.when(F.col("income_code").between(1, 8), F.col("income_code")).cast("double"),
        "insured": F.when(F.col("insured_code") == 1, 1.0).when(F.col("insured_code") == 2, 0.0),
    }
    long = tagged.select(cohort.alias("cohort"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("variable"), e.alias("x")) for n, e in vars_.items()])).alias("v")) \
        .select("cohort", "v.variable", "v.x")
    return long.groupBy("cohort", "variable").agg(F.count("x").alias("n"), F.avg("x").alias("mean"))


def rule_score_from(current: DataFrame) -> DataFrame:
    return current.select("record_id", rule_points().alias("rule_points"))


def rule_score(spark: SparkSession, root: str) -> DataFrame:
    """Points of the fixed comparator rule for every record (null when an input is missing)."""
    return rule_score_from(common.current(spark, root))


def overlap_lift(spark: SparkSession, root: str, c: float = 0.7) -> DataFrame:
    """Joint top-5% rows of two scores among unlabelled people, against the independence expectation."""
    cur = common.current(spark, root)
    h = hidden_positive_weights(spark, root, c).filter(F.col("s") == 0)
    rule = rule_score_from(cur).filter(F.col("rule_points").isNotNull())
    rows = h.join(rule, "record_id").select(F.col("h").alias("a"), F.col("rule_points").cast("double").alias("b"))
    qa = exact_quantiles(rows, [], "a", [0.95]).select(F.col("quantile").alias("_qa"))
    qb = exact_quantiles(rows, [], "b", [0.95]).select(F.col("quantile").alias("_qb"))
    j = rows.crossJoin(F.broadcast(qa)).crossJoin(F.broadcast(qb))
    ta, tb = F.col("a") >= F.col("_qa"), F.col("b") >= F.col("_qb")
    agg = j.agg(F.count(F.lit(1)).alias("n"), F.count_if(ta).alias("n_a"), F.count_if(tb).alias("n_b"),
                F.count_if(ta & tb).alias("both"))
    expected = F.greatest(F.col("n_a").cast("double") * F.col("n_b") / F.col("n"), F.lit(1.0))
    return agg.select("n", "n_a", "n_b", "both", expected.alias("expected"), (F.col("both") / expected).alias("lift"))


# ---- the same results stated in SQL -------------------------------------------------------------

_HIST = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
s2 AS (SELECT wave, p, y FROM scored UNION ALL SELECT NULL, p, y FROM scored),
h AS (SELECT wave, p, sum(y) AS pos, sum(1 - y) AS neg FROM s2 GROUP BY wave, p)"""

ROC_AUC_SQL = _HIST + """,
c AS (
  SELECT *, sum(neg) OVER (PARTITION BY wave ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM h
)
SELECT wave, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (cn - neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY wave
"""

AVERAGE_PRECISION_SQL = _HIST + """,
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM h
  WINDOW w AS (PARTITION BY wave ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
a AS (
  SELECT wave, sum(pos + neg) AS rows, sum(pos) AS positives,
    CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap FROM c GROUP BY wave
)
SELECT wave, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives, ap,
  ap / (positives / rows) AS gain FROM a
"""

RECALL_AT_SPECIFICITY_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
t AS (
  SELECT 0.9 AS spec, quantile_cont(p, 0.9) AS threshold FROM scored WHERE y = 0
  UNION ALL SELECT 0.95, quantile_cont(p, 0.95) FROM scored WHERE y = 0
)
SELECT spec, threshold, avg(CASE WHEN p >= threshold THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 1) AS recall,
  avg(CASE WHEN p < threshold THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 0) AS achieved_spec
FROM scored, t GROUP BY spec, threshold
"""

_BINS = """
e AS (
  SELECT {keys_sel} quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
  FROM {src} {group}
),
b AS (
  SELECT {src}.*, len(list_filter(q[2:10], lambda x: x <= p)) AS bin, q FROM {src} {join}
),
bins AS (
  SELECT {keys_sel} bin, count(*) AS n, avg(p) AS predicted, avg(y) AS observed,
    any_value(q[bin + 1]) AS lo, any_value(CASE WHEN bin = 9 THEN q[11] + 1e-9 ELSE q[bin + 2] END) AS hi
  FROM b GROUP BY {keys_grp} bin
)"""

CALIBRATION_CURVE_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
{_BINS.format(keys_sel='', src='scored', group='', join=', e', keys_grp='')}
SELECT CAST(bin AS INTEGER) AS bin, CAST(n AS BIGINT) AS n, predicted, observed, lo, hi FROM bins
"""

METRIC_PANEL_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
s2 AS (SELECT wave, p, y FROM scored UNION ALL SELECT NULL, p, y FROM scored),
e AS (
  SELECT wave, quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q FROM s2 GROUP BY wave
),
b AS (
  SELECT s2.wave, s2.p, s2.y, len(list_filter(e.q[2:10], lambda x: x <= s2.p)) AS bin
  FROM s2 JOIN e ON s2.wave IS NOT DISTINCT FROM e.wave
),
bins AS (SELECT wave, bin, count(*) AS n, avg(p) AS predicted, avg(y) AS observed FROM b GROUP BY wave, bin),
h AS (SELECT wave, p, sum(y) AS pos, sum(1 - y) AS neg FROM s2 GROUP BY wave, p),
c AS (
  SELECT *, sum(pos) OVER wd AS tp, sum(neg) OVER wd AS fp, sum(neg) OVER wa AS cn FROM h
  WINDOW wd AS (PARTITION BY wave ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY wave ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT wave, sum(pos * tp / (tp + fp)) / sum(pos) AS ap, sum(pos) / sum(pos + neg) AS prev,
    sum(pos * (cn - neg / 2.0)) / (sum(pos) * sum(neg)) AS auc FROM c GROUP BY wave
),
t AS (
  SELECT wave, quantile_cont(p, 0.9) AS t90, quantile_cont(p, 0.95) AS t95 FROM s2 WHERE y = 0 GROUP BY wave
),
r AS (
  SELECT s2.wave, avg(CASE WHEN p >= t90 THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 1) AS recall90,
    avg(CASE WHEN p >= t95 THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 1) AS recall95,
    avg((p - y) ^ 2) AS brier, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss
  FROM s2 JOIN t ON s2.wave IS NOT DISTINCT FROM t.wave GROUP BY s2.wave
),
ec AS (SELECT wave, sum(n * abs(predicted - observed)) / sum(n) AS ece FROM bins GROUP BY wave)
SELECT m.wave, ap, ap / prev AS gain, auc, recall90, recall95, brier, log_loss, ece, prev AS prevalence
FROM m JOIN r ON m.wave IS NOT DISTINCT FROM r.wave JOIN ec ON m.wave IS NOT DISTINCT FROM ec.wave
"""

CONFORMAL_COVERAGE_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
cal AS (SELECT y AS cls, CASE WHEN y = 0 THEN p ELSE 1 - p END AS s FROM scored WHERE record_id % 2 = 0),
ranked AS (SELECT cls, s, row_number() OVER (PARTITION BY cls ORDER BY s) - 1 AS rk, count(*) OVER (PARTITION BY cls) AS n FROM cal),
al AS (SELECT unnest([0.05, 0.10, 0.20]) AS alpha),
want AS (
  SELECT cls, alpha, n, CAST(ceil(least(ceil((n + 1) * (1 - alpha)) / n, 1.0) * (n - 1)) AS BIGINT) AS k
  FROM (SELECT DISTINCT cls, n FROM ranked), al
),
q AS (
  SELECT alpha, max(s) FILTER (WHERE w.cls = 0) AS q0, max(s) FILTER (WHERE w.cls = 1) AS q1
  FROM want w JOIN ranked r ON r.cls = w.cls AND r.rk = w.k GROUP BY alpha
),
t AS (SELECT alpha, q0, q1, y, p <= q0 AS h0, 1 - p <= q1 AS h1 FROM scored, q WHERE record_id % 2 = 1)
SELECT alpha, q0, q1,
  avg(CASE WHEN h0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 0) AS coverage0,
  avg(CASE WHEN h1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE y = 1) AS coverage1,
  avg(CASE WHEN NOT h0 AND NOT h1 THEN 1.0 ELSE 0.0 END) AS empty,
  avg(CASE WHEN h0 <> h1 THEN 1.0 ELSE 0.0 END) AS single,
  avg(CASE WHEN h0 AND h1 THEN 1.0 ELSE 0.0 END) AS "both",
  avg(CASE WHEN NOT h0 AND h1 THEN 1.0 ELSE 0.0 END) AS only1
FROM t GROUP BY alpha, q0, q1
"""

THRESHOLD_FOR_RECALL_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
cp AS (SELECT p FROM scored WHERE record_id % 2 = 0 AND y = 1),
th AS (
  SELECT 0.7 AS target, (SELECT quantile_cont(p, 0.3) FROM cp) AS threshold
  UNION ALL SELECT 0.8, (SELECT quantile_cont(p, 0.2) FROM cp)
  UNION ALL SELECT 0.9, (SELECT quantile_cont(p, 0.1) FROM cp)
),
a AS (
  SELECT target, threshold, sum(CASE WHEN p >= threshold AND y = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN p >= threshold THEN 1 ELSE 0 END) AS sel, sum(y) AS pos, count(*) AS n
  FROM scored, th WHERE record_id % 2 = 1 GROUP BY target, threshold
)
SELECT target, threshold, tp / pos AS recall, sel / n AS selected, tp / nullif(sel, 0) AS precision,
  CASE WHEN tp > 0 THEN sel / tp END AS nns FROM a
"""

HIGH_RISK_CLASS_MIX_SQL = f"""
WITH {CURRENT_CTE},
r AS (
  SELECT CASE WHEN diabetes_code IN (2, 3) THEN 0 WHEN diabetes_code = 4 THEN 1 WHEN diabetes_code = 1 THEN 2 END AS class,
    CASE WHEN screened_code = 1 THEN true WHEN screened_code = 2 THEN false END AS tested,
    1.0 / (1.0 + exp(4.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END))) AS p
  FROM cur WHERE age_band BETWEEN 1 AND 13 AND bp_code BETWEEN 1 AND 2 AND gen_health_code BETWEEN 1 AND 5
),
k AS (SELECT * FROM r WHERE class IS NOT NULL AND tested IS NOT NULL),
top AS (SELECT * FROM k WHERE p >= (SELECT quantile_cont(p, 0.9) FROM k)),
c AS (SELECT tested, class, count(*) AS n FROM top GROUP BY tested, class)
SELECT tested, CAST(class AS INTEGER) AS class, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY tested) AS share FROM c
"""

NET_BENEFIT_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
r AS (SELECT * FROM scored WHERE w > 0),
g AS (SELECT round(0.02 + 0.01 * i, 10) AS t FROM range(0, 49) tbl(i)),
tot AS (SELECT sum(w) AS W, sum(w * y) / sum(w) AS prev FROM r),
s AS (
  SELECT t, sum(CASE WHEN p >= t AND y = 1 THEN w ELSE 0 END) AS tp, sum(CASE WHEN p >= t AND y = 0 THEN w ELSE 0 END) AS fp,
    sum(CASE WHEN p >= t THEN w ELSE 0 END) AS sw FROM g, r GROUP BY t
)
SELECT t, tp / W - fp / W * t / (1 - t) AS nb_model, prev - (1 - prev) * t / (1 - t) AS nb_all, 0.0 AS nb_none,
  sw / W AS selected_share, tp / W - fp / W * t / (1 - t) > greatest(prev - (1 - prev) * t / (1 - t), 0) + 1e-9 AS useful
FROM s, tot
"""

NNS_BY_BAND_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
r AS (SELECT * FROM scored WHERE w > 0),
e AS (SELECT list_sort(list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS q FROM r),
b AS (SELECT r.*, len(list_filter(q[2:len(q) - 1], lambda x: x < p)) + 1 AS band FROM r, e),
a AS (SELECT band, count(*) AS n, sum(w * y) / sum(w) AS risk, sum(w * y) / sum(sum(w * y)) OVER () AS share FROM b GROUP BY band),
pr AS (SELECT unnest([25.0, 32.0, 40.0]) AS price)
SELECT CAST(band AS INTEGER) AS band, price, CAST(n AS BIGINT) AS n, risk, CASE WHEN risk > 0 THEN 1 / risk END AS nns,
  CASE WHEN risk > 0 THEN price / risk END AS cost, share AS case_share
FROM a, pr
"""

COVERAGE_CURVE_SQL = f"""
WITH {CURRENT_CTE}, {SCORED_CTE},
r AS (SELECT * FROM scored WHERE w > 0),
o AS (
  SELECT *, sum(w) OVER wo / sum(w) OVER () AS cw, sum(w * y) OVER wo / sum(w * y) OVER () AS cc,
    sum(w * y) OVER wo / sum(w) OVER wo AS risk, row_number() OVER wo AS rn
  FROM r WINDOW wo AS (ORDER BY p DESC, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tg AS (SELECT unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50, 0.75, 1.0]) AS target),
pick AS (
  SELECT target, coalesce((SELECT min(rn) FROM o WHERE cw >= target), (SELECT max(rn) FROM o)) AS rn FROM tg
),
pr AS (SELECT unnest([25.0, 32.0, 40.0]) AS price)
SELECT target, price, cc AS found, CASE WHEN risk > 0 THEN 1 / risk END AS nns, CASE WHEN risk > 0 THEN price / risk END AS cost
FROM pick JOIN o USING (rn), pr
"""

_AUDIT = f"""
WITH {CURRENT_CTE},
sc AS (
  SELECT record_id, CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS y, final_weight AS w, sex_code, age_band, race_code, income_code,
    1.0 / (1.0 + exp(4.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END))) AS p
  FROM cur WHERE diabetes_code IN (1, 2, 3) AND age_band BETWEEN 1 AND 13 AND bp_code BETWEEN 1 AND 2
    AND gen_health_code BETWEEN 1 AND 5 AND final_weight > 0 AND record_id % 5 = 0
),
th AS (SELECT quantile_cont(p, 0.9) AS t FROM sc WHERE y = 0),
r AS (SELECT sc.*, p >= t AS sel {{extra}} FROM sc, th),
long AS (
  SELECT 'sex' AS attribute, CASE sex_code WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS grp, * FROM r
  UNION ALL SELECT 'age', CASE WHEN age_band BETWEEN 1 AND 5 THEN '18-44' WHEN age_band BETWEEN 6 AND 9 THEN '45-64'
    WHEN age_band BETWEEN 10 AND 13 THEN '65+' END, * FROM r
  UNION ALL SELECT 'race', CASE WHEN race_code BETWEEN 1 AND 8 THEN CAST(race_code AS VARCHAR) END, * FROM r
  UNION ALL SELECT 'income', CASE WHEN income_code BETWEEN 1 AND 8 THEN CAST(income_code AS VARCHAR) END, * FROM r
)"""

GROUP_METRICS_SQL = _AUDIT.replace("{extra}", "") + """
SELECT attribute, grp, CAST(count(*) AS BIGINT) AS n, sum(w * y) / sum(w) AS prevalence,
  sum(CASE WHEN sel THEN w ELSE 0 END) / sum(w) AS selection,
  sum(CASE WHEN sel THEN w * y ELSE 0 END) / nullif(sum(w * y), 0) AS tpr,
  sum(CASE WHEN sel THEN w * (1 - y) ELSE 0 END) / nullif(sum(w * (1 - y)), 0) AS fpr,
  sum(CASE WHEN sel THEN w * y ELSE 0 END) / nullif(sum(CASE WHEN sel THEN w ELSE 0 END), 0) AS ppv,
  sum(w * p) / sum(w) AS mean_p, sum(w * p) / sum(w) - sum(w * y) / sum(w) AS gap
FROM long WHERE grp IS NOT NULL GROUP BY attribute, grp HAVING count(*) >= 400
"""

DISPARITY_SUMMARY_SQL = f"""
WITH gm AS ({GROUP_METRICS_SQL})
SELECT attribute, CAST(count(*) AS BIGINT) AS groups, max(selection) - min(selection) AS selection_range,
  max(tpr) - min(tpr) AS tpr_range, max(fpr) - min(fpr) AS fpr_range, max(gap) - min(gap) AS gap_range,
  min(tpr) FILTER (WHERE tpr > 0) / max(tpr) FILTER (WHERE tpr > 0) AS tpr_ratio
FROM gm GROUP BY attribute
"""

CORRECTED_FAIRNESS_SQL = _AUDIT.replace(
    "{extra}", ", CASE WHEN y = 1 THEN 1.0 ELSE least(greatest((least(p / 0.7, 1.0) - p) / (1 - p), 0.0), 1.0) END AS h") + """
SELECT attribute, grp, CAST(count(*) AS BIGINT) AS n, sum(w * h) / sum(w) AS prevalence,
  sum(CASE WHEN sel THEN w ELSE 0 END) / sum(w) AS selection,
  sum(CASE WHEN sel THEN w * h ELSE 0 END) / nullif(sum(w * h), 0) AS tpr,
  sum(CASE WHEN sel THEN w * (1 - h) ELSE 0 END) / nullif(sum(w * (1 - h)), 0) AS fpr,
  sum(CASE WHEN sel THEN w * h ELSE 0 END) / nullif(sum(CASE WHEN sel THEN w ELSE 0 END), 0) AS ppv,
  sum(w * p) / sum(w) - sum(w * h) / sum(w) AS gap
FROM long WHERE grp IS NOT NULL GROUP BY attribute, grp HAVING count(*) >= 400
"""

GROUP_GAIN_AUDIT_SQL = f"""
WITH {CURRENT_CTE},
sc AS (
  SELECT record_id, race_code, CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS y,
    1.0 / (1.0 + exp(4.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END))) AS p,
    1.0 / (1.0 + exp(6.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END) - 0.0737 * (bmi_x100 / 100.0))) AS p2
  FROM cur WHERE diabetes_code IN (1, 2, 3) AND age_band BETWEEN 1 AND 13 AND bp_code BETWEEN 1 AND 2
    AND gen_health_code BETWEEN 1 AND 5 AND bmi_x100 IS NOT NULL AND record_id % 5 = 0
),
th AS (SELECT quantile_cont(p, 0.9) AS t1, quantile_cont(p2, 0.9) AS t2 FROM sc WHERE y = 0),
a AS (
  SELECT CAST(race_code AS INTEGER) AS grp, count(*) AS n,
    sum(CASE WHEN p >= t1 AND y = 1 THEN 1 ELSE 0 END) / nullif(sum(y), 0) AS recall_base,
    sum(CASE WHEN p2 >= t2 AND y = 1 THEN 1 ELSE 0 END) / nullif(sum(y), 0) AS recall_new,
    avg(CASE WHEN p >= t1 THEN 1.0 ELSE 0.0 END) AS sel_base, avg(CASE WHEN p2 >= t2 THEN 1.0 ELSE 0.0 END) AS sel_new,
    avg(p) - avg(y) AS gap_base, avg(p2) - avg(y) AS gap_new
  FROM sc, th WHERE race_code BETWEEN 1 AND 8 GROUP BY race_code
)
SELECT grp, CAST(n AS BIGINT) AS n, recall_base, recall_new, recall_new - recall_base AS gain, sel_base, sel_new,
  gap_base, gap_new FROM a WHERE n >= 500
"""

_PU = f"""
WITH {CURRENT_CTE},
pu AS (
  SELECT record_id, final_weight, age_band, bmi_x100, income_code, insured_code,
    CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS s,
    1.0 / (1.0 + exp(4.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END))) AS p_s
  FROM cur WHERE diabetes_code IN (1, 2, 3, 4) AND age_band BETWEEN 1 AND 13 AND bp_code BETWEEN 1 AND 2
    AND gen_health_code BETWEEN 1 AND 5
)"""

LABEL_FREQUENCY_SQL = _PU + """,
o AS (SELECT s, row_number() OVER (ORDER BY p_s DESC, record_id) AS rn, count(*) OVER () AS n FROM pu),
c AS (SELECT s, rn, sum(s) OVER (ORDER BY rn) AS cs, n FROM o),
qs AS (SELECT q, CAST(floor(n * q / 50) AS BIGINT) AS k FROM range(1, 51) t(q), (SELECT count(*) AS n FROM pu) WHERE floor(n * q / 50) > 0),
r AS (SELECT CAST(q AS INTEGER) AS q, k, cs / k AS share FROM qs JOIN c ON c.rn = qs.k)
SELECT q, k, share, max(share) OVER () AS best FROM r
"""

PREVALENCE_SENSITIVITY_SQL = _PU + """,
cg AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS c)
SELECT c, sum(final_weight * s) / sum(final_weight) AS labelled,
  sum(final_weight * least(p_s / c, 1.0)) / sum(final_weight) AS true_prev,
  sum(CASE WHEN s = 0 THEN final_weight * least(greatest((1 - c) / c * p_s / greatest(1 - p_s, 1e-9), 0.0), 1.0) ELSE 0 END)
    / sum(final_weight) AS hidden
FROM pu, cg WHERE final_weight > 0 GROUP BY c
"""

HIDDEN_POSITIVE_WEIGHTS_SQL = _PU + """
SELECT record_id, s, p_s, CASE WHEN s = 1 THEN 1.0 ELSE least(greatest((1 - 0.7) / 0.7 * p_s / greatest(1 - p_s, 1e-9), 0.0), 1.0) END AS h
FROM pu
"""

HIDDEN_POSITIVE_PROFILE_SQL = _PU + """,
d AS (SELECT *, least(p_s / 0.7, 1.0) - p_s AS dd FROM pu),
top AS (SELECT record_id FROM d WHERE s = 0 ORDER BY dd DESC, record_id LIMIT 20000),
c AS (
  SELECT CASE WHEN s = 1 THEN 'labelled' WHEN record_id IN (SELECT record_id FROM top) THEN 'hidden' ELSE 'rest' END AS cohort, * FROM d
),
long AS (
  SELECT cohort, 'age_band' AS variable, age_band::DOUBLE AS x FROM c
  UNION ALL SELECT cohort, 'bmi', bmi_x100 / 100.0 FROM c
  UNION ALL SELECT cohort, 'income_code', CASE WHEN income_code BETWEEN 1 AND 8 THEN income_code END::DOUBLE FROM c
  UNION ALL SELECT cohort, 'insured', CASE insured_code WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END FROM c
)
SELECT cohort, variable, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean FROM long GROUP BY cohort, variable
"""

RULE_SCORE_SQL = f"""
WITH {CURRENT_CTE}
SELECT record_id, CAST(
  (CASE WHEN age_band BETWEEN 1 AND 5 THEN 0 WHEN age_band BETWEEN 6 AND 7 THEN 2 WHEN age_band BETWEEN 8 AND 9 THEN 3
        WHEN age_band BETWEEN 10 AND 13 THEN 4 END)
  + (CASE WHEN bmi_x100 < 2500 THEN 0 WHEN bmi_x100 < 3000 THEN 1 WHEN bmi_x100 IS NOT NULL THEN 3 END)
  + (CASE active_code WHEN 2 THEN 2 WHEN 1 THEN 0 END)
  + (CASE fruit_code WHEN 2 THEN 1 WHEN 1 THEN 0 END)
  + (CASE bp_code WHEN 2 THEN 2 WHEN 1 THEN 0 END) AS INTEGER) AS rule_points
FROM cur
"""

OVERLAP_LIFT_SQL = f"""
WITH h AS ({HIDDEN_POSITIVE_WEIGHTS_SQL}), rs AS ({RULE_SCORE_SQL}),
r AS (SELECT h.h AS a, CAST(rs.rule_points AS DOUBLE) AS b FROM h JOIN rs USING (record_id) WHERE h.s = 0 AND rs.rule_points IS NOT NULL),
q AS (SELECT quantile_cont(a, 0.95) AS qa, quantile_cont(b, 0.95) AS qb FROM r),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE a >= qa) AS n_a, count(*) FILTER (WHERE b >= qb) AS n_b,
    count(*) FILTER (WHERE a >= qa AND b >= qb) AS "both" FROM r, q
)
SELECT CAST(n AS BIGINT) AS n, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST("both" AS BIGINT) AS "both",
  greatest(n_a * n_b / n, 1.0) AS expected, "both" / greatest(n_a * n_b / n, 1.0) AS lift FROM c
"""
