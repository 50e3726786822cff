"""Data-quality rules for a validated table: domain quarantine, duplicate, conflict and extreme flags.

Flags that depend on other rows (an earlier identical row, a conflicting
target) are computed by aggregating per value group (one row per group,
partially aggregated before the shuffle) and joining that back on a single
array-valued group key, so a value pattern shared by a large share of rows
is never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_domain(col: Column, lo: float, hi: float, whole: bool = True) -> Column:
    ok = col.isNotNull() & col.between(lo, hi)
    if whole:
        ok = ok & (col == F.floor(col))
    return F.coalesce(ok, F.lit(False))


def domain_split(rows: DataFrame, domains: dict) -> DataFrame:
    """Add ``violations`` (the columns out of their domain, in column order) and ``valid``."""
    checks = [F.when(~in_domain(F.col(c), lo, hi), F.lit(c)) for c, (lo, hi) in domains.items()]
    return rows.withColumn("violations", F.array_compact(F.array(*checks))) \
        .withColumn("valid", F.size("violations") == 0)


def flag_first_occurrence(rows: DataFrame, keys: list[str], order: list[str], flag: str) -> DataFrame:
    """``flag`` is true for every row but the first (by ``order``) of each group of equal ``keys``."""
    keyed = rows.withColumn("_gk", F.array(*[F.col(k) for k in keys]))
    first = keyed.groupBy("_gk").agg(F.min(F.struct(*order)).alias("_first"))
    j = keyed.join(first, "_gk", "inner")
    return j.withColumn(flag, F.struct(*order) != F.col("_first")).drop("_first", "_gk")


def flag_conflicts(rows: DataFrame, features: list[str], target: str, flag: str) -> DataFrame:
    """``flag`` is true for rows whose feature vector occurs with more than one target value."""
    keyed = rows.withColumn("_gk", F.array(*[F.col(k) for k in features]))
    groups = keyed.groupBy("_gk").agg((F.min(target) != F.max(target)).alias(flag))
    return keyed.join(groups, "_gk", "inner").drop("_gk")
