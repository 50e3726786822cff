"""Exact ordered statistics without a single-partition window.

``prefix_sums`` collapses rows to distinct ordering values per group (ties
enter together), cuts each group's distinct values into range buckets at
approximate-quantile edges, runs the running sums inside each bucket, and adds
the totals of the earlier buckets, which come from a small bucket table.  The
result is exact: approximation only decides where buckets split, never a sum.

Exact quantiles, AUC, average precision, coverage curves and top-k cut ranks
are all read from that prefix table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import saved

# Range buckets per shuffle partition of the session, so buckets follow the
# partition count that the session is sized with.
BUCKETS_PER_PARTITION = 4


def _keys(keys) -> list[str]:
    return list(keys or [])


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Join on key columns, treating null keys as equal (a null key marks a total row)."""
    keys = _keys(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right) if broadcast else right)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("right", "full", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return out.drop(*[f"__r_{k}" for k in keys])


def collapse(rows: DataFrame, keys, order: str, sums: dict[str, Column]) -> DataFrame:
    """One row per (keys, distinct ``order`` value) with the given sums."""
    return rows.groupBy(*_keys(keys), order).agg(*[expr.alias(name) for name, expr in sums.items()])


def prefix_sums(distinct: DataFrame, keys, order: str, value_cols, descending: bool = False,
                buckets: int | None = None) -> DataFrame:
    """Add ``cum_<col>`` (inclusive running sums over ``order``) per key group.

    ``distinct`` must hold one row per (keys, order value), e.g. from
    :func:`collapse`; ``order`` is numeric.  ``buckets`` sets the least number
    of range buckets per group; by default it follows the session's shuffle
    partitions.  Nothing runs while the plan is built.
    """
    keys = _keys(keys)
    value_cols = list(value_cols)
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    if buckets is None:
        buckets = BUCKETS_PER_PARTITION * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A value's bucket is the number of edges below it: first among every
    # side-th edge, then among the side - 1 edges that follow.
    side = isqrt(max(buckets, 4) - 1) + 1
    levels = [i / side ** 2 for i in range(1, side ** 2)]
    edges = distinct.groupBy(*keys).agg(F.percentile_approx(order, levels, 10 * side ** 2).alias("_edges"))
    # picked out once per group: a row then looks at 2 * side edges, not at all of them
    edges = edges.withColumn("_every", F.filter("_edges", lambda e, i: i % side == side - 1))

    def below(edge: Column) -> Column:
        return edge < F.col(order)

    coarse = F.size(F.filter("_every", below))
    fine = F.size(F.filter(F.slice("_edges", F.col("_coarse") * side + 1, F.lit(side - 1)), below))
    # Edges hold one row per key group: a small table, broadcast to the scan.
    tagged = join_on(distinct, edges, keys, "inner", broadcast=True).withColumn("_coarse", coarse)
    tagged = tagged.withColumn("_bucket", F.coalesce(F.col("_coarse") * side + fine, F.lit(0))).drop("_edges", "_every", "_coarse")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ordering).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.sum(c).over(inner).alias(f"_in_{c}") for c in value_cols])
    totals = tagged.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    first = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols])
    out = join_on(local, offsets, [*keys, "_bucket"], "inner")
    return out.select(*[F.col(c) for c in distinct.columns],
                      *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in value_cols])


def exact_quantiles(rows: DataFrame, keys, value: str, levels, weight: str | None = None) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For n values the quantile at level q is the value at 0-based rank
    h = q(n - 1), interpolated between ranks floor(h) and ceil(h).  Returns
    (keys..., level, quantile).  Nulls in ``value`` are ignored.
    """
    keys = _keys(keys)
    base = rows.filter(F.col(value).isNotNull())
    dist = collapse(base, keys, value, {"_cnt": F.count(F.lit(1))})
    return quantiles_from_counts(dist, keys, value, "_cnt", levels)


def quantiles_from_counts(dist: DataFrame, keys, value: str, count: str, levels) -> DataFrame:
    """:func:`exact_quantiles` over a table of distinct values with their counts."""
    keys = _keys(keys)
    dist = dist.select(*keys, value, F.col(count).alias("_cnt")).filter(F.col("_cnt") > 0)
    pref = prefix_sums(dist, keys, value, ["_cnt"])
    pref = pref.withColumn("_start", F.col("cum__cnt") - F.col("_cnt"))
    counts = dist.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    targets = (counts.crossJoin(F.broadcast(_levels(dist.sparkSession, levels)))
               .withColumn("_h", F.col("level") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h")))
    lo = _rank_value(pref, targets, keys, "_lo", value, "_vlo")
    hi = _rank_value(pref, targets, keys, "_hi", value, "_vhi")
    out = join_on(join_on(targets, lo, [*keys, "level"], "left"), hi, [*keys, "level"], "left")
    return out.select(*keys, "level", (F.col("_vlo") + (F.col("_h") - F.col("_lo"))
                                       * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def _levels(spark, levels) -> DataFrame:
    return spark.createDataFrame([(float(q),) for q in levels], "level double")


def order_statistics(rows: DataFrame, keys, value: str, ranks: DataFrame) -> DataFrame:
    """Value at given 0-based ranks of ``value`` (ascending) per key group.

    ``ranks`` holds keys..., ``level`` (an identifier of the request) and
    ``_k`` (the rank).  Returns keys..., level, ``value_at``.
    """
    keys = _keys(keys)
    base = rows.filter(F.col(value).isNotNull())
    dist = collapse(base, keys, value, {"_cnt": F.count(F.lit(1))})
    pref = prefix_sums(dist, keys, value, ["_cnt"]).withColumn("_start", F.col("cum__cnt") - F.col("_cnt"))
    return _rank_value(pref, ranks, keys, "_k", value, "value_at")


def _rank_value(pref: DataFrame, targets: DataFrame, keys, rank_col: str, value: str, alias: str) -> DataFrame:
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "level", F.col(rank_col).alias("_k"))
    p = pref.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(value).alias(alias), "_start", "cum__cnt")
    cond = [F.col(f"_p_{k}").eqNullSafe(F.col(f"_t_{k}")) for k in keys] + [
        F.col("_start") <= F.col("_k"), F.col("_k") < F.col("cum__cnt")]
    # The targets hold one row per (group, level): small, so broadcast them.
    joined = p.join(F.broadcast(t), cond, "inner")
    return joined.select(*[F.col(f"_t_{k}").alias(k) for k in keys], "level", alias)


def first_crossing(rows: DataFrame, score: str, tiebreak: str, measure: str, sums, cuts: DataFrame,
                   descending: bool = True) -> DataFrame:
    """Running sums at the first row whose running ``measure`` reaches each cut's target.

    Rows are ordered by ``score`` (descending by default) and then by the
    unique ``tiebreak`` ascending.  ``cuts`` holds ``cut_id`` and ``target``;
    a target beyond the total selects the last row.  Returns cut_id, target,
    ``score_at``, ``tiebreak_at`` and ``cum_<c>`` for ``measure`` and each of
    ``sums``.

    Two passes keep it exact and distributed: the first finds, on the
    histogram of distinct scores, the tie group the cut falls in; the second
    orders only the rows of those groups (at most one group per cut) by the
    tiebreak.  ``rows`` is read once for each pass.
    """
    cols = [measure] + [c for c in sums if c != measure]
    dist = saved(collapse(rows, [], score, {c: F.sum(c) for c in cols}))
    pref = prefix_sums(dist, [], score, cols, descending=descending)
    total = pref.agg(F.max(f"cum_{measure}").alias("_total"))
    t = cuts.crossJoin(F.broadcast(total)).withColumn("_t", F.least(F.col("target"), F.col("_total")))
    grp = pref.join(F.broadcast(t), (F.col(f"cum_{measure}") - F.col(measure) < F.col("_t"))
                    & (F.col("_t") <= F.col(f"cum_{measure}")), "inner")
    grp = saved(grp.select("cut_id", "target", F.col(score).alias("_g"),
                           (F.col("_t") - (F.col(f"cum_{measure}") - F.col(measure))).alias("_r"),
                           *[(F.col(f"cum_{c}") - F.col(c)).alias(f"_before_{c}") for c in cols]))
    chosen = grp.select(F.col("_g").alias(score)).distinct()
    # At most one tie group per cut: a small set of scores.
    members = rows.join(F.broadcast(chosen), score, "left_semi")
    inner = prefix_sums(saved(collapse(members, [score], tiebreak, {c: F.sum(c) for c in cols})),
                        [score], tiebreak, cols)
    inner = inner.select(F.col(score).alias("_g"), F.col(tiebreak).alias("_tb"),
                         *[F.col(f"cum_{c}").alias(f"_in_{c}") for c in cols])
    cand = inner.join(F.broadcast(grp), "_g", "inner")
    hit = F.col(f"_in_{measure}") >= F.col("_r")
    reached = F.when(hit, F.col("_tb"))
    at = cand.groupBy("cut_id", "target", "_g", *[f"_before_{c}" for c in cols]).agg(
        F.coalesce(F.min(reached), F.max("_tb")).alias("tiebreak_at"),
        *[F.coalesce(F.min_by(f"_in_{c}", reached), F.max_by(f"_in_{c}", "_tb")).alias(f"_in_{c}") for c in cols])
    return at.select("cut_id", "target", F.col("_g").alias("score_at"), "tiebreak_at",
                     *[(F.col(f"_before_{c}") + F.col(f"_in_{c}")).alias(f"cum_{c}") for c in cols])


def exact_ranks_by(rows: DataFrame, order: Column, name: str = "rank") -> DataFrame:
    """Rows with their 0-based rank by ``order`` (values assumed distinct), from bucketed prefix counts."""
    keyed = rows.withColumn("_ord", order)
    dist = collapse(keyed, [], "_ord", {"_c": F.count(F.lit(1))})
    pref = prefix_sums(dist, [], "_ord", ["_c"])
    return keyed.join(pref.select("_ord", (F.col("cum__c") - 1).alias(name)), "_ord").drop("_ord")
