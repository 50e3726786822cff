"""Group audits of a screening threshold: rates per group and gaps between groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_attributes(rows: DataFrame, attributes: dict[str, Column], keep) -> DataFrame:
    """One row per (row, attribute) with the row's group label; null groups drop out."""
    arr = F.array(*[F.struct(F.lit(name).alias("attribute"), expr.cast("string").alias("grp"))
                    for name, expr in attributes.items()])
    return rows.select(*keep, F.explode(arr).alias("_a")).select(*keep, "_a.attribute", "_a.grp") \
        .filter(F.col("grp").isNotNull())


def group_metrics(rows: DataFrame, attributes: dict[str, Column], min_rows: int, score: str = "p",
                  label: str = "y", weight: str = "w", selected: str = "selected",
                  pos_weight: str | None = None, neg_weight: str | None = None) -> DataFrame:
    """Weighted prevalence, selection, TPR, FPR, PPV, mean score and calibration gap per group.

    Labels may be soft: ``pos_weight`` and ``neg_weight`` give each row's
    positive and negative mass (default w*y and w*(1-y)); a row counts once
    toward n and the size floor either way.
    """
    w = F.col(weight).cast("double")
    pw = F.col(pos_weight) if pos_weight else w * F.col(label)
    nw = F.col(neg_weight) if neg_weight else w * (1 - F.col(label))
    base = rows.select("*", pw.alias("_pw"), nw.alias("_nw"), w.alias("_w"))
    long = stack_attributes(base, attributes, [score, selected, "_w", "_pw", "_nw"])
    s = F.col(selected)
    agg = long.groupBy("attribute", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_w").alias("W"), F.sum("_pw").alias("Pw"), F.sum("_nw").alias("Nw"),
        F.sum(F.when(s, F.col("_w")).otherwise(0.0)).alias("Sw"),
        F.sum(F.when(s, F.col("_pw")).otherwise(0.0)).alias("TPw"),
        F.sum(F.when(s, F.col("_nw")).otherwise(0.0)).alias("FPw"),
        F.sum(F.col("_w") * F.col(score)).alias("WP"))
    agg = agg.filter(F.col("n") >= min_rows)
    prevalence = F.col("Pw") / F.col("W")
    mean_p = F.col("WP") / F.col("W")
    return agg.select("attribute", "grp", "n", prevalence.alias("prevalence"), (F.col("Sw") / F.col("W")).alias("selection"),
                      F.try_divide(F.col("TPw"), F.col("Pw")).alias("tpr"),
                      F.try_divide(F.col("FPw"), F.col("Nw")).alias("fpr"),
                      F.try_divide(F.col("TPw"), F.col("TPw") + F.col("FPw")).alias("ppv"),
                      mean_p.alias("mean_p"), (mean_p - prevalence).alias("gap"))


def disparity_summary(metrics: DataFrame) -> DataFrame:
    """Per attribute: spread of selection, TPR, FPR and gap, and min/max TPR over groups with TPR > 0."""
    def spread(c):
        return F.max(c) - F.min(c)
    pos_tpr = F.when(F.col("tpr") > 0, F.col("tpr"))
    return metrics.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("groups"), spread("selection").alias("selection_range"),
        spread("tpr").alias("tpr_range"), spread("fpr").alias("fpr_range"), spread("gap").alias("gap_range"),
        F.try_divide(F.min(pos_tpr), F.max(pos_tpr)).alias("tpr_ratio"))
