"""Decision analysis of a risk score: net benefit, number needed to screen, coverage curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import first_crossing, quantiles_from_counts


def threshold_grid(start: float = 0.02, stop: float = 0.50, step: float = 0.01) -> list[float]:
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def net_benefit(rows: DataFrame, thresholds, score: str = "p", label: str = "y", weight: str = "w") -> DataFrame:
    """Net benefit of treating rows with score >= t, against treating all and none.

    Scores are bucketed on the threshold grid (bucket = number of thresholds
    at or below the score) and aggregated to one row per bucket; the curve is
    a running sum from the top bucket down.  No row is compared against every
    threshold.
    """
    grid = [float(t) for t in thresholds]
    w, y = F.col(weight).cast("double"), F.col(label)
    bucket = F.size(F.filter(F.array(*[F.lit(t) for t in grid]), lambda t: t <= F.col(score)))
    per = rows.groupBy(bucket.alias("b")).agg(F.sum(F.when(y == 1, w).otherwise(0.0)).alias("tp"),
                                              F.sum(F.when(y == 0, w).otherwise(0.0)).alias("fp"))
    spark = rows.sparkSession
    tdf = spark.createDataFrame([(i + 1, t) for i, t in enumerate(grid)], "b_min int, t double")
    # Grid: a fixed small table; the bucket table has at most len(grid) + 1 rows.
    j = tdf.crossJoin(F.broadcast(per)).filter(F.col("b") >= F.col("b_min"))
    sel = j.groupBy("t").agg(F.sum("tp").alias("TP"), F.sum("fp").alias("FP"))
    tot = per.agg(F.sum("tp").alias("P"), F.sum("fp").alias("N"))
    out = tdf.join(sel, "t", "left").crossJoin(F.broadcast(tot))
    W = F.col("P") + F.col("N")
    prev = F.col("P") / W
    odds = F.col("t") / (1 - F.col("t"))
    TP, FP = F.coalesce("TP", F.lit(0.0)), F.coalesce("FP", F.lit(0.0))
    nb_model = TP / W - FP / W * odds
    nb_all = prev - (1 - prev) * odds
    return out.select("t", nb_model.alias("nb_model"), nb_all.alias("nb_all"), F.lit(0.0).alias("nb_none"),
                      ((TP + FP) / W).alias("selected_share"),
                      (nb_model > F.greatest(nb_all, F.lit(0.0)) + 1e-9).alias("useful"))


def useful_range(curve: DataFrame) -> DataFrame:
    """Lowest and highest useful threshold, how many there are, and the best gain over both trivial policies."""
    gain = F.col("nb_model") - F.greatest(F.col("nb_all"), F.lit(0.0))
    return curve.agg(F.min(F.when(F.col("useful"), F.col("t"))).alias("t_low"),
                     F.max(F.when(F.col("useful"), F.col("t"))).alias("t_high"),
                     F.count_if(F.col("useful")).alias("useful_count"), F.max(gain).alias("best_gain"))


def nns_by_band(rows: DataFrame, prices, bins: int = 10, score: str = "p", label: str = "y",
                weight: str = "w") -> DataFrame:
    """Risk, number needed to screen, cost per case and case share per quantile band of the score.

    Edges are the distinct unweighted quantiles at 0, 1/bins, ..., 1 with the
    ends opened to -inf and +inf; bands are right-closed and numbered from 1.
    """
    counts = rows.groupBy(score).agg(F.count(F.lit(1)).alias("_c"))
    q = quantiles_from_counts(counts, [], score, "_c", [i / bins for i in range(bins + 1)])
    edges = q.agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("_e"))
    edges = edges.select(F.concat(F.array(F.lit(float("-inf"))), F.slice("_e", F.lit(2), F.greatest(F.size("_e") - 2, F.lit(0))),
                                  F.array(F.lit(float("inf")))).alias("_e"))
    w, y = F.col(weight).cast("double"), F.col(label).cast("double")
    j = rows.crossJoin(F.broadcast(edges))
    band = (F.size(F.filter(F.slice("_e", 2, F.size("_e") - 1), lambda e: e < F.col(score))) + 1).cast("int")
    per = j.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("_sw"),
                                            F.sum(w * y).alias("_swy"))
    per = per.withColumn("risk", F.col("_swy") / F.col("_sw")) \
        .withColumn("case_share", F.col("_swy") / F.sum("_swy").over(Window.partitionBy()))
    spark = rows.sparkSession
    price = spark.createDataFrame([(float(p),) for p in prices], "price double")
    nns = F.when(F.col("risk") > 0, 1 / F.col("risk"))
    return per.crossJoin(F.broadcast(price)).select(
        "band", "price", "n", "risk", nns.alias("nns"), (nns * F.col("price")).alias("cost"), "case_share")


def coverage_curve(rows: DataFrame, targets, prices, score: str = "p", label: str = "y", weight: str = "w",
                   tiebreak: str = "record_id") -> DataFrame:
    """Screening the highest-risk share of the weighted population: cases found, NNS and cost.

    Rows are ordered by score descending, then ``tiebreak``; for each target
    share, the cut is the first row whose running weight share reaches it.
    """
    spark = rows.sparkSession
    base = rows.select(score, tiebreak, F.col(weight).cast("double").alias("_w"),
                       (F.col(weight) * F.col(label)).cast("double").alias("_wy"))
    tot = base.agg(F.sum("_w").alias("_W"), F.sum("_wy").alias("_WY"))
    cuts = spark.createDataFrame([(i, float(t)) for i, t in enumerate(targets)], "cut_id int, share double")
    cuts = cuts.crossJoin(F.broadcast(tot)).select("cut_id", (F.col("share") * F.col("_W")).alias("target"), "share")
    hit = first_crossing(base, score, tiebreak, "_w", ["_wy"], cuts.select("cut_id", "target"))
    hit = hit.join(F.broadcast(cuts.select("cut_id", "share")), "cut_id").crossJoin(F.broadcast(tot))
    risk = F.col("cum__wy") / F.col("cum__w")
    nns = F.when(risk > 0, 1 / risk)
    price = spark.createDataFrame([(float(p),) for p in prices], "price double")
    return hit.crossJoin(F.broadcast(price)).select(
        F.col("share").alias("target"), "price", (F.col("cum__wy") / F.col("_WY")).alias("found"),
        nns.alias("nns"), (nns * F.col("price")).alias("cost"))
