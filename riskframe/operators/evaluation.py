"""Evaluation of risk scores: discrimination, precision, calibration, conformal sets.

Every metric starts from a score histogram: one row per (group, distinct
score) with positive and negative counts, built by a partial and final
aggregate, so raw rows are read once.  Ranks, quantiles, calibration bins and
losses come from exact prefix sums over that histogram
(:mod:`riskframe.operators.ordered`); no metric sorts raw rows in one task.
Group keys may be null; a null key marks the total over all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import (collapse, exact_quantiles, join_on, order_statistics,
                                         prefix_sums, quantiles_from_counts)


def histogram(rows: DataFrame, keys, score: str = "p", label: str = "y", weight: str | None = None) -> DataFrame:
    """Per (keys, score): pos and neg counts (weight sums when ``weight`` is given)."""
    unit = F.col(weight).cast("double") if weight else F.lit(1.0)
    return collapse(rows, keys, score, {
        "pos": F.sum(F.when(F.col(label) == 1, unit).otherwise(0.0)),
        "neg": F.sum(F.when(F.col(label) == 0, unit).otherwise(0.0))})


def with_total(hist: DataFrame, key: str, score: str = "p") -> DataFrame:
    """Add the histogram over all groups, with a null ``key``."""
    total = hist.groupBy(score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")) \
        .withColumn(key, F.lit(None).cast(hist.schema[key].dataType))
    return hist.unionByName(total)


def auc_from_histogram(hist: DataFrame, keys, score: str = "p") -> DataFrame:
    """keys, positives, negatives, auc (ties count half; null if a class is empty)."""
    pref = prefix_sums(hist, keys, score, ["neg"])
    agg = pref.groupBy(*keys).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("_num"))
    return agg.select(*keys, F.col("P").cast("bigint").alias("positives"),
                      F.col("N").cast("bigint").alias("negatives"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_num") / (F.col("P") * F.col("N"))).alias("auc"))


def ap_from_histogram(hist: DataFrame, keys, score: str = "p") -> DataFrame:
    """keys, rows, positives, ap (step-wise over distinct scores, descending), gain = ap / prevalence."""
    pref = prefix_sums(hist, keys, score, ["pos", "neg"], descending=True)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = pref.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("_rows"), F.sum("pos").alias("_P"),
        F.sum(F.col("pos") * precision).alias("_num"))
    ap = F.when(F.col("_P") > 0, F.col("_num") / F.col("_P"))
    return agg.select(*keys, F.col("_rows").cast("bigint").alias("rows"),
                      F.col("_P").cast("bigint").alias("positives"),
                      ap.alias("ap"), F.try_divide(ap, F.col("_P") / F.col("_rows")).alias("gain"))


def recall_at_specificity(hist: DataFrame, keys, specs, score: str = "p") -> DataFrame:
    """Threshold = quantile of negatives' scores at level spec; recall and achieved specificity."""
    thr = quantiles_from_counts(hist, keys, score, "neg", specs) \
        .withColumnRenamed("level", "spec").withColumnRenamed("quantile", "threshold")
    # Thresholds: one row per (group, spec), broadcast against the histogram.
    j = join_on(hist, thr, keys, "inner", broadcast=True)
    agg = j.groupBy(*keys, "spec", "threshold").agg(
        F.sum(F.when(F.col(score) >= F.col("threshold"), F.col("pos")).otherwise(0.0)).alias("_tp"),
        F.sum("pos").alias("_P"),
        F.sum(F.when(F.col(score) < F.col("threshold"), F.col("neg")).otherwise(0.0)).alias("_tn"),
        F.sum("neg").alias("_N"))
    return agg.select(*keys, "spec", "threshold", F.try_divide(F.col("_tp"), F.col("_P")).alias("recall"),
                      F.try_divide(F.col("_tn"), F.col("_N")).alias("achieved_spec"))


def calibration_from_histogram(hist: DataFrame, keys, score: str = "p", bins: int = 10) -> DataFrame:
    """Quantile-bin calibration: bin i holds e_i <= p < e_(i+1), with 1e-9 added to the top edge.

    Edges are exact quantiles (linear interpolation) at 0, 1/bins, ..., 1;
    tied edges leave empty bins, which produce no row.
    """
    levels = [i / bins for i in range(bins + 1)]
    h = hist.withColumn("_n", F.col("pos") + F.col("neg"))
    q = quantiles_from_counts(h, keys, score, "_n", levels)
    edges = q.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("level", "quantile"))).alias("_e"))
    edges = edges.select(*keys, F.transform("_e", lambda s: s["quantile"]).alias("_edges"))
    edges = edges.withColumn("_edges", F.concat(F.slice("_edges", 1, bins),
                                                F.array(F.element_at("_edges", bins + 1) + F.lit(1e-9))))
    # One edge array per group: a small table.
    j = join_on(h, edges, keys, "inner", broadcast=True)
    inner = F.slice("_edges", 2, bins - 1)
    j = j.withColumn("bin", F.size(F.filter(inner, lambda e: e <= F.col(score))).cast("int"))
    j = j.withColumn("lo", F.element_at("_edges", F.col("bin") + 1)) \
        .withColumn("hi", F.element_at("_edges", F.col("bin") + 2))
    return j.groupBy(*keys, "bin").agg(
        F.sum("_n").cast("bigint").alias("n"), (F.sum(F.col(score) * F.col("_n")) / F.sum("_n")).alias("predicted"),
        (F.sum("pos") / F.sum("_n")).alias("observed"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))


def ece_from_histogram(hist: DataFrame, keys, score: str = "p", bins: int = 10) -> DataFrame:
    """Expected calibration error: sum over non-empty bins of n / rows * |mean p - mean y|."""
    curve = calibration_from_histogram(hist, keys, score, bins)
    return curve.groupBy(*keys).agg(
        (F.sum(F.col("n") * F.abs(F.col("predicted") - F.col("observed"))) / F.sum("n")).alias("ece"))


def losses_from_histogram(hist: DataFrame, keys, score: str = "p") -> DataFrame:
    """Brier score, log loss and prevalence."""
    p = F.col(score)
    n = F.sum(F.col("pos") + F.col("neg"))
    return hist.groupBy(*keys).agg(
        (F.sum(F.col("pos") * F.pow(p - 1, 2) + F.col("neg") * F.pow(p, 2)) / n).alias("brier"),
        (-F.sum(F.col("pos") * F.log(p) + F.col("neg") * F.log(1 - p)) / n).alias("log_loss"),
        (F.sum("pos") / n).alias("prevalence"))


def metric_panel(hist: DataFrame, keys, score: str = "p") -> DataFrame:
    """AP and gain, AUC, recall at 90% and 95% specificity, Brier, log loss, ECE and prevalence."""
    ap = ap_from_histogram(hist, keys, score).select(*keys, "ap", "gain")
    auc = auc_from_histogram(hist, keys, score).select(*keys, "auc")
    rec = recall_at_specificity(hist, keys, [0.9, 0.95], score).groupBy(*keys).agg(
        F.max(F.when(F.col("spec") == 0.9, F.col("recall"))).alias("recall90"),
        F.max(F.when(F.col("spec") == 0.95, F.col("recall"))).alias("recall95"))
    loss = losses_from_histogram(hist, keys, score)
    e = ece_from_histogram(hist, keys, score)
    out = join_on(join_on(join_on(join_on(ap, auc, keys), rec, keys), loss, keys), e, keys)
    return out.select(*keys, "ap", "gain", "auc", "recall90", "recall95", "brier", "log_loss", "ece", "prevalence")


def conformal_sets(rows: DataFrame, alphas, score: str = "p", label: str = "y",
                   split: str = "calibration") -> DataFrame:
    """Class-conditional (Mondrian) conformal sets for a binary outcome.

    Calibration rows have ``split`` true.  Class c's nonconformity score is
    1 - P(class c); per alpha, q_c is the calibration score at 0-based index
    ceil(level (n_c - 1)) with level = min(ceil((n_c + 1)(1 - alpha)) / n_c, 1).
    A test set holds class c when its score is at most q_c.
    """
    spark = rows.sparkSession
    cal = rows.filter(F.col(split)).select(
        F.col(label).cast("int").alias("cls"),
        F.when(F.col(label) == 0, F.col(score)).otherwise(1 - F.col(score)).alias("_s"))
    n_c = cal.groupBy("cls").agg(F.count(F.lit(1)).alias("n_c"))
    alpha_df = spark.createDataFrame([(float(a),) for a in alphas], "alpha double")
    lvl = F.least(F.ceil((F.col("n_c") + 1) * (1 - F.col("alpha"))) / F.col("n_c"), F.lit(1.0))
    ranks = n_c.crossJoin(F.broadcast(alpha_df)).select(
        "cls", F.col("alpha").alias("level"), F.ceil(lvl * (F.col("n_c") - 1)).alias("_k"))
    q = order_statistics(cal, ["cls"], "_s", ranks)
    qs = q.groupBy("level").agg(F.max(F.when(F.col("cls") == 0, F.col("value_at"))).alias("q0"),
                                F.max(F.when(F.col("cls") == 1, F.col("value_at"))).alias("q1")) \
        .withColumnRenamed("level", "alpha")
    test = histogram(rows.filter(~F.col(split)), [], score, label)
    # One row per alpha: broadcast against the test histogram.
    j = test.crossJoin(F.broadcast(qs))
    has0 = F.coalesce(F.col(score) <= F.col("q0"), F.lit(False))
    has1 = F.coalesce((1 - F.col(score)) <= F.col("q1"), F.lit(False))
    n = F.sum(F.col("pos") + F.col("neg"))

    def share(cond):
        return F.sum(F.when(cond, F.col("pos") + F.col("neg")).otherwise(0.0)) / n
    return j.groupBy("alpha", "q0", "q1").agg(
        F.try_divide(F.sum(F.when(has0, F.col("neg")).otherwise(0.0)), F.sum("neg")).alias("coverage0"),
        F.try_divide(F.sum(F.when(has1, F.col("pos")).otherwise(0.0)), F.sum("pos")).alias("coverage1"),
        share(~has0 & ~has1).alias("empty"), share(has0 != has1).alias("single"),
        share(has0 & has1).alias("both"), share(~has0 & has1).alias("only1"))


def threshold_for_recall(rows: DataFrame, targets, score: str = "p", label: str = "y",
                         split: str = "calibration") -> DataFrame:
    """Thresholds from calibration positives' quantiles at 1 - target, evaluated on test rows."""
    cal_pos = rows.filter(F.col(split) & (F.col(label) == 1))
    spark = rows.sparkSession
    levels = spark.createDataFrame([(float(t), 1.0 - float(t)) for t in targets], "target double, level double")
    thr = exact_quantiles(cal_pos, [], score, [1.0 - float(t) for t in targets])
    thr = thr.join(F.broadcast(levels), "level").select("target", F.col("quantile").alias("threshold"))
    test = histogram(rows.filter(~F.col(split)), [], score, label)
    j = test.crossJoin(F.broadcast(thr))
    sel = F.col(score) >= F.col("threshold")
    agg = j.groupBy("target", "threshold").agg(
        F.sum(F.when(sel, F.col("pos")).otherwise(0.0)).alias("_tp"),
        F.sum(F.when(sel, F.col("pos") + F.col("neg")).otherwise(0.0)).alias("_sel"),
        F.sum("pos").alias("_P"), F.sum(F.col("pos") + F.col("neg")).alias("_n"))
    precision = F.try_divide(F.col("_tp"), F.col("_sel"))
    return agg.select("target", "threshold", F.try_divide(F.col("_tp"), F.col("_P")).alias("recall"),
                      (F.col("_sel") / F.col("_n")).alias("selected"), precision.alias("precision"),
                      F.when(precision > 0, 1 / precision).alias("nns"))


def isotonic_map(rows: DataFrame, score: str = "p", label: str = "y") -> DataFrame:
    """Non-decreasing least-squares fit of ``label`` on ``score``, one value per distinct score.

    Rows are pooled per distinct score first; MLlib's isotonic regression
    (pool-adjacent-violators within partitions, then a merge of the blocks)
    fits the count-weighted distinct table.
    """
    from pyspark.ml.regression import IsotonicRegression

    pooled = rows.groupBy(score).agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(F.col(label).cast("double")).alias("observed")) \
        .withColumn("_wt", F.col("n").cast("double"))
    model = IsotonicRegression(featuresCol=score, labelCol="observed", weightCol="_wt",
                               predictionCol="calibrated", isotonic=True).fit(pooled)
    return model.transform(pooled).drop("_wt")
