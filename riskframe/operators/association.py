"""Weighted association screens between answers and a binary or multi-class outcome.

Each screen runs as one scan with a partial and final aggregate: the sums for
every variable are computed side by side (no row explosion), and only a table
with one row per variable (or per variable level) is shaped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import collapse, prefix_sums

Z95 = 1.959964


def size_class(v: Column) -> Column:
    """Conventional size class of Cramér's V."""
    return (F.when(v.isNull(), None).when(v < 0.1, "negligible").when(v < 0.3, "small")
            .when(v < 0.5, "medium").otherwise("large"))


def _long(agg_row: DataFrame, variables, fields) -> DataFrame:
    """Turn a one-row wide aggregate into one row per variable."""
    structs = [F.struct(F.lit(v).alias("variable"), *[F.col(f"{f}__{v}").alias(f) for f in fields])
               for v in variables]
    return agg_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def binary_screen(rows: DataFrame, variables, outcome: str = "y", weight: str | None = "w") -> DataFrame:
    """Per 0/1 variable: weighted 2x2 cells, odds ratio with Woolf interval and Cramér's V.

    Cells are rescaled to sum to the Kish effective size of the variable's
    non-null rows before the interval and chi-square are taken, so scaling
    all weights changes nothing.  OR, interval, V and its class are null when
    a cell is zero.
    """
    w = f"CAST({weight} AS DOUBLE)" if weight else "1.0"
    y = outcome
    aggs = []
    # Built as SQL text: one JVM call per aggregate instead of dozens.
    for v in variables:
        present = f"({v} IS NOT NULL AND {y} IS NOT NULL)"
        aggs += [
            F.expr(f"count(CASE WHEN {present} THEN 1 END)").alias(f"n__{v}"),
            F.expr(f"sum(CASE WHEN {present} THEN {w} END)").alias(f"sw__{v}"),
            F.expr(f"sum(CASE WHEN {present} THEN {w} * {w} END)").alias(f"sw2__{v}"),
            F.expr(f"sum(CASE WHEN {present} AND {v} = 1 AND {y} = 1 THEN {w} ELSE 0D END)").alias(f"a__{v}"),
            F.expr(f"sum(CASE WHEN {present} AND {v} = 1 AND {y} = 0 THEN {w} ELSE 0D END)").alias(f"b__{v}"),
            F.expr(f"sum(CASE WHEN {present} AND {v} = 0 AND {y} = 1 THEN {w} ELSE 0D END)").alias(f"c__{v}"),
            F.expr(f"sum(CASE WHEN {present} AND {v} = 0 AND {y} = 0 THEN {w} ELSE 0D END)").alias(f"d__{v}"),
        ]
    wide = rows.agg(*aggs)
    cells = _long(wide, variables, ["n", "sw", "sw2", "a", "b", "c", "d"])
    return odds_ratio_columns(cells)


def odds_ratio_columns(cells: DataFrame) -> DataFrame:
    """From cells (n, sw, sw2, a, b, c, d) derive the screen's columns."""
    scaled = cells.selectExpr("*", "sw * sw / sw2 AS n_eff", "(sw * sw / sw2) / sw AS k",
                              "a > 0 AND b > 0 AND c > 0 AND d > 0 AS ok")
    out = scaled.selectExpr(
        "variable", "CAST(n AS BIGINT) AS n", "n_eff", "try_divide(a + b, sw) AS exposed",
        "try_divide(a, a + b) AS rate_exposed", "try_divide(c, c + d) AS rate_unexposed",
        "try_divide(try_divide(a, a + b), try_divide(c, c + d)) AS risk_ratio",
        "CASE WHEN ok THEN a * d / (b * c) END AS odds_ratio",
        f"CASE WHEN ok THEN exp(ln(a * d / (b * c)) - {Z95} * sqrt(1 / (a * k) + 1 / (b * k) + 1 / (c * k) + 1 / (d * k))) END AS lo",
        f"CASE WHEN ok THEN exp(ln(a * d / (b * c)) + {Z95} * sqrt(1 / (a * k) + 1 / (b * k) + 1 / (c * k) + 1 / (d * k))) END AS hi",
        # V = sqrt(chi2 / n_eff); on the rescaled cells n_eff cancels.
        "CASE WHEN ok THEN sqrt(pow((a * d - b * c) * k * k, 2)"
        " / ((a + b) * k * (c + d) * k * (a + c) * k * (b + d) * k)) END AS v")
    return out.withColumn("v_class", size_class(F.col("v")))


def ordinal_screen(rows: DataFrame, variables, outcome: str = "y", weight: str | None = "w") -> DataFrame:
    """Per ordinal variable: rate per level, weighted Pearson r with its z, max/min ratio, monotonicity."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    stack = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("level"))
                                for v in variables]))
    long = (rows.select(w.alias("_w"), F.col(outcome).cast("double").alias("_y"), stack.alias("_s"))
            .select("_w", "_y", "_s.variable", "_s.level")
            .filter(F.col("level").isNotNull() & F.col("_y").isNotNull()))
    levels = long.groupBy("variable", "level").agg(
        F.sum("_w").alias("sw"), F.sum(F.col("_w") * F.col("_w")).alias("sw2"),
        F.sum(F.col("_w") * F.col("_y")).alias("swy"))
    x = F.col("level").cast("double")
    per_var = levels.groupBy("variable").agg(
        F.sort_array(F.collect_list(F.struct("level", (F.col("swy") / F.col("sw")).alias("rate")))).alias("lv"),
        F.sum("sw").alias("Sw"), F.sum("sw2").alias("Sw2"), F.sum(F.col("sw") * x).alias("Sx"),
        F.sum(F.col("sw") * x * x).alias("Sxx"), F.sum("swy").alias("Sy"),
        F.sum(F.col("swy") * x).alias("Sxy"))
    sw, sx, sy = F.col("Sw"), F.col("Sx"), F.col("Sy")
    # y is 0/1, so sum(w y^2) = sum(w y).
    r = F.try_divide(sw * F.col("Sxy") - sx * sy,
                     F.sqrt((sw * F.col("Sxx") - sx * sx) * (sw * sy - sy * sy)))
    n_eff = F.try_divide(sw * sw, F.col("Sw2"))
    rates = F.col("lv.rate")
    idx = F.sequence(F.lit(1), F.greatest(F.size("lv") - 1, F.lit(1)))
    nondec = F.forall(idx, lambda i: (F.size("lv") < 2) | (F.element_at(rates, i + 1) >= F.element_at(rates, i)))
    noninc = F.forall(idx, lambda i: (F.size("lv") < 2) | (F.element_at(rates, i + 1) <= F.element_at(rates, i)))
    mn, mx = F.array_min(rates), F.array_max(rates)
    return per_var.select(
        "variable", F.col("lv.level").alias("levels"), rates.alias("rates"), r.alias("r"),
        n_eff.alias("n_eff"), (r * F.sqrt(F.greatest(n_eff - 1, F.lit(1.0)))).alias("z"),
        F.when(mn > 0, mx / mn).alias("ratio"), (nondec | noninc).alias("monotone"))


def cramers_v(rows: DataFrame, variables, outcome: str, weight: str | None = "w") -> DataFrame:
    """Weighted Cramér's V of each variable against a multi-class outcome.

    The r x c table of weight sums over observed levels and classes is
    rescaled to the Kish effective size; V and chi-square are null when any
    of the r*c cells is empty.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    stack = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("level"))
                                for v in variables]))
    long = (rows.select(w.alias("_w"), F.col(outcome).cast("int").alias("cls"), stack.alias("_s"))
            .select("_w", "cls", "_s.variable", "_s.level")
            .filter(F.col("level").isNotNull() & F.col("cls").isNotNull()))
    cells = long.groupBy("variable", "level", "cls").agg(
        F.sum("_w").alias("o"), F.sum(F.col("_w") * F.col("_w")).alias("o2"))
    by_var = Window.partitionBy("variable")
    cells = (cells
             .withColumn("row_t", F.sum("o").over(Window.partitionBy("variable", "level")))
             .withColumn("col_t", F.sum("o").over(Window.partitionBy("variable", "cls")))
             .withColumn("tot", F.sum("o").over(by_var))
             .withColumn("e", F.col("row_t") * F.col("col_t") / F.col("tot")))
    per_var = cells.groupBy("variable").agg(
        F.countDistinct("level").cast("int").alias("r"), F.countDistinct("cls").cast("int").alias("c"),
        F.count(F.lit(1)).alias("cells"), F.min("o").alias("min_o"),
        F.sum("o").alias("sw"), F.sum("o2").alias("sw2"),
        F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")).alias("chi2_raw"))
    n_eff = F.col("sw") * F.col("sw") / F.col("sw2")
    full = (F.col("cells") == F.col("r") * F.col("c")) & (F.col("min_o") > 0)
    chi2 = F.when(full, F.col("chi2_raw") * n_eff / F.col("sw"))
    v = F.when(full & (F.least("r", "c") > 1),
               F.sqrt(chi2 / (n_eff * (F.least("r", "c") - 1))))
    return per_var.select("variable", "r", "c", n_eff.alias("n_eff"), chi2.alias("chi2"), v.alias("v"),
                          size_class(v).alias("v_class"))


def cliffs_delta(rows: DataFrame, keys, value: str, group: str) -> DataFrame:
    """Exact Cliff's delta of ``value`` between group 'a' and group 'b' per key.

    delta = (#pairs a > b - #pairs a < b) / (n_a n_b) over all pairs, computed
    from running counts over distinct values: no pair is materialized and no
    sample is drawn.
    """
    keys = list(keys or [])
    base = rows.filter(F.col(value).isNotNull() & F.col(group).isin("a", "b"))
    dist = collapse(base, keys, value, {
        "na": F.count(F.when(F.col(group) == "a", 1)).cast("double"),
        "nb": F.count(F.when(F.col(group) == "b", 1)).cast("double")})
    pref = prefix_sums(dist, keys, value, ["nb"])
    parts = pref.groupBy(*keys).agg(
        F.sum("na").alias("n_a"), F.sum("nb").alias("n_b"),
        F.sum(F.col("na") * (F.col("cum_nb") - F.col("nb"))).alias("gt"),
        F.sum(F.col("na") * F.col("cum_nb")).alias("le"))
    # a < b pairs: each a row against the b rows strictly above its value.
    lt = F.col("n_a") * F.col("n_b") - F.col("le")
    return parts.select(*keys, F.col("n_a").cast("bigint").alias("n_a"),
                        F.col("n_b").cast("bigint").alias("n_b"),
                        F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
                               (F.col("gt") - lt) / (F.col("n_a") * F.col("n_b"))).alias("delta"))
