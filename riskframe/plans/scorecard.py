"""Point scorecard for diabetes risk: fit, risk bands, scoring, comparison and transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.operators.scorecard import Scorecard, calibrate_bands, fit_scorecard, strict_json_safe, write_strict_json
from riskframe.plans import common
from riskframe.plans.evaluation import rule_score_from
from riskframe.plans.harmonize import abroad_common
from riskframe.sources.tables import read_table

# Band levels per variable, reference level first.
LEVELS = {
    "age": ["<35", "35-44", "45-54", "55-64", "65+"],
    "bmi": ["<25", "25-29", "30-34", "35+"],
    "health": ["vgood", "good", "poor"],
    "bp": ["no", "yes"],
    "chol": ["no", "yes"],
    "sex": ["female", "male"],
}


def band_columns() -> list:
    a, b, h = F.col("age_band"), F.col("bmi_x100"), F.col("gen_health_code")
    return [
        F.when(a.between(1, 3), "<35").when(a.between(4, 5), "35-44").when(a.between(6, 7), "45-54")
         .when(a.between(8, 9), "55-64").when(a.between(10, 13), "65+").alias("age"),
        F.when(b < 2500, "<25").when(b < 3000, "25-29").when(b < 3500, "30-34").when(b.isNotNull(), "35+").alias("bmi"),
        F.when(h.between(1, 2), "vgood").when(h == 3, "good").when(h.between(4, 5), "poor").alias("health"),
        F.when(F.col("bp_code") == 1, "no").when(F.col("bp_code") == 2, "yes").alias("bp"),
        F.when(F.col("chol_high_code") == 2, "no").when(F.col("chol_high_code") == 1, "yes").alias("chol"),
        F.when(F.col("sex_code") == 2, "female").when(F.col("sex_code") == 1, "male").alias("sex"),
    ]


def scorecard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records with y (code 1 vs 2, 3), a positive weight, the six bands and the train flag."""
    rows = common.weighted_outcomes(spark, root)
    return rows.select("record_id", "wave", "y", "w", *band_columns(),
                       (F.col("record_id") % 5 != 0).alias("train"))


def _fit(rows: DataFrame):
    train = rows.filter("train")
    card = fit_scorecard(train, LEVELS)
    scored = rows.withColumn("total", card.total())
    bands = calibrate_bands(scored.filter("train"))
    return card, bands, scored


def scorecard_build(spark: SparkSession, root: str) -> DataFrame:
    """Integer points per (variable, level) from a weighted logistic model on banded factors."""
    card, _, _ = _fit(scorecard_rows(spark, root))
    return spark.createDataFrame(card.rows(), "variable string, level string, coef double, points int")


def scorecard_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Point-total bands cut at training quantiles with their weighted observed risk."""
    _, bands, _ = _fit(scorecard_rows(spark, root))
    return bands.table


def write_scorecard(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the points table and the risk per band of total points."""
    scorecard_build(spark, root).write.mode("overwrite").parquet(f"{out_dir}/points")
    scorecard_risk_bands(spark, root).write.mode("overwrite").parquet(f"{out_dir}/bands")


def _apply(card: Scorecard, bands, rows: DataFrame) -> DataFrame:
    scored = rows.withColumn("total", card.total()).withColumn("band", bands.band(F.col("total")))
    risk = bands.table.select("band", "risk")
    # At most one row per band (a handful): broadcast.
    return scored.join(F.broadcast(risk), "band", "left")


def scorecard_apply(spark: SparkSession, root: str) -> DataFrame:
    """Point total, band and band risk for every record of the scorecard's rows."""
    rows = scorecard_rows(spark, root)
    card, bands, _ = _fit(rows)
    return _apply(card, bands, rows).select("record_id", "total", "band", "risk")


def common_sample_compare(spark: SparkSession, root: str) -> DataFrame:
    """AUC and AP of the scorecard total, its band risk and the comparator rule on the same test rows."""
    rows = scorecard_rows(spark, root)
    card, bands, _ = _fit(rows)
    applied = _apply(card, bands, rows.filter(~F.col("train")))
    rule = rule_score_from(common.current(spark, root))
    test = applied.join(rule, "record_id").filter(F.col("risk").isNotNull() & F.col("rule_points").isNotNull())
    long = test.select("y", F.explode(F.array(
        F.struct(F.lit("scorecard_total").alias("candidate"), F.col("total").cast("double").alias("p")),
        F.struct(F.lit("scorecard_risk").alias("candidate"), F.col("risk").alias("p")),
        F.struct(F.lit("rule_points").alias("candidate"), F.col("rule_points").cast("double").alias("p")))).alias("c"))
    long = long.select("y", "c.candidate", "c.p")
    hist = ev.histogram(long, ["candidate"])
    auc = ev.auc_from_histogram(hist, ["candidate"])
    ap = ev.ap_from_histogram(hist, ["candidate"])
    j = auc.join(ap, "candidate").select("candidate", F.col("rows").alias("n"), "auc", "ap")
    ref = j.filter(F.col("candidate") == "rule_points").select(F.col("auc").alias("_ra"), F.col("ap").alias("_rp"))
    return j.crossJoin(ref).select("candidate", "n", "auc", "ap", (F.col("auc") - F.col("_ra")).alias("auc_diff"),
                                   (F.col("ap") - F.col("_rp")).alias("ap_diff"))


def band_transport(spark: SparkSession, root: str, source_wave: int = 2015, target_wave: int = 2016,
                   min_rows: int = 200) -> DataFrame:
    """Risk per band of a scorecard fitted on one wave against the risk observed in the next."""
    rows = scorecard_rows(spark, root)
    card, bands, _ = _fit(rows.filter(F.col("wave") == source_wave))
    target = rows.filter(F.col("wave") == target_wave).withColumn("total", card.total()) \
        .withColumn("band", bands.band(F.col("total"))).filter(F.col("band").isNotNull())
    obs = target.groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                     (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("target_risk"))
    j = obs.filter(F.col("n") >= min_rows).join(bands.table.select("band", F.col("risk").alias("source_risk")), "band")
    return j.select("band", "n", "source_risk", "target_risk", (F.col("target_risk") - F.col("source_risk")).alias("gap"))


def strict_json_export(spark: SparkSession, root: str) -> DataFrame:
    """The risk band table with infinities and NaN mapped so that any JSON parser accepts it."""
    return strict_json_safe(scorecard_risk_bands(spark, root))


def export_risk_bands(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the risk band table as strict JSON lines, keeping null fields."""
    write_strict_json(scorecard_risk_bands(spark, root), out_dir)


# Scorecard items both surveys measure: age, BMI, self-rated health, pressure, sex.
TRANSPORT_LEVELS = {k: v for k, v in LEVELS.items() if k != "chol"}


def _abroad_bands(abroad: DataFrame) -> DataFrame:
    base = abroad_common(abroad)
    extra = abroad.select(F.col("interview_id").alias("id"), "health_rating")
    rows = base.join(extra, "id")
    age, bmi, h = F.col("age_years"), F.col("bmi"), F.col("health_rating")
    return rows.filter(F.col("diabetes").isNotNull() & (F.col("w") > 0)).select(
        "id", F.col("diabetes").alias("y"), "w",
        F.when(age < 35, "<35").when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64")
         .when(age.isNotNull(), "65+").alias("age"),
        F.when(bmi < 25, "<25").when(bmi < 30, "25-29").when(bmi < 35, "30-34").when(bmi.isNotNull(), "35+").alias("bmi"),
        F.when(h.between(1, 2), "vgood").when(h == 3, "good").when(h.between(4, 5), "poor").alias("health"),
        F.when(F.col("bp") == 0, "no").when(F.col("bp") == 1, "yes").alias("bp"),
        F.when(F.col("sex") == 0, "female").when(F.col("sex") == 1, "male").alias("sex"),
        (F.abs(F.xxhash64(F.col("id"), F.lit("transport"))) % 10 < 7).alias("refit"))


def scorecard_transport(spark: SparkSession, root: str) -> DataFrame:
    """Home scorecard carried unchanged abroad, against one refitted on 70% of the abroad sample.

    Both are evaluated on the other 30%: discrimination (AUC, AP) and
    weighted calibration of the band risk (observed, predicted, ratio).
    """
    home = scorecard_rows(spark, root)
    card = fit_scorecard(home.filter("train"), TRANSPORT_LEVELS)
    hs = home.withColumn("total", card.total())
    bands = calibrate_bands(hs.filter("train"))
    abroad = _abroad_bands(read_table(spark, root, "abroad_interviews"))
    test = abroad.filter(~F.col("refit"))
    refit_card = fit_scorecard(abroad.filter("refit"), TRANSPORT_LEVELS)
    refit_bands = calibrate_bands(abroad.filter("refit").withColumn("total", refit_card.total()))
    parts = []
    for name, c, b in (("home_unchanged", card, bands), ("abroad_refit", refit_card, refit_bands)):
        scored = _apply(c, b, test).filter(F.col("risk").isNotNull()).withColumn("variant", F.lit(name))
        parts.append(scored.select("variant", "y", "w", "total", "risk"))
    both = parts[0].unionByName(parts[1])
    hist = ev.histogram(both.withColumn("p", F.col("total").cast("double")), ["variant"])
    disc = ev.auc_from_histogram(hist, ["variant"]).join(ev.ap_from_histogram(hist, ["variant"]), "variant")
    w = F.col("w")
    cal = both.groupBy("variant").agg((F.sum(w * F.col("y")) / F.sum(w)).alias("observed"),
                                      (F.sum(w * F.col("risk")) / F.sum(w)).alias("predicted"))
    return disc.join(cal, "variant").select("variant", F.col("rows").alias("n"), "auc", "ap", "observed", "predicted",
                                            (F.col("observed") / F.col("predicted")).alias("ratio"))
