"""Integer point scorecards: fit from banded factors, calibrate totals to risk bands, apply.

The points table and the band edges are a handful of numbers; they are
turned into column expressions (map lookups and a comparison chain), so
scoring a table is a pure projection with no join and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import quantiles_from_counts
from riskframe.operators.regression import design_cells, fit_logistic


@dataclass
class Scorecard:
    """variable -> ordered levels (reference first) -> points, with the fitted coefficients."""
    levels: dict
    coef: dict
    points: dict
    unit: float

    def rows(self):
        return [(v, lvl, float(self.coef[v][lvl]), int(self.points[v][lvl]))
                for v, lvls in self.levels.items() for lvl in lvls]

    def total(self) -> Column:
        """Sum of points of a row's levels; null if any band is null or a level is unknown."""
        expr = None
        for v, lvls in self.levels.items():
            m = F.create_map(*[x for lvl in lvls for x in (F.lit(lvl), F.lit(int(self.points[v][lvl])))])
            term = F.try_element_at(m, F.col(v))
            expr = term if expr is None else expr + term
        return expr.cast("int")


def fit_scorecard(rows: DataFrame, levels: dict, label: str = "y", weight: str = "w") -> Scorecard:
    """Weighted logistic model on dummies of non-reference levels (weights scaled to mean 1).

    Points are round-half-even(coef / unit) with unit the smallest positive
    coefficient (1 if none); reference levels score 0.  Rows need every band.
    """
    dummies = {}
    for v, lvls in levels.items():
        for lvl in lvls[1:]:
            dummies[f"{v}={lvl}"] = (F.col(v) == lvl).cast("double")
    complete = F.lit(True)
    for v in levels:
        complete = complete & F.col(v).isNotNull()
    design = rows.filter(complete).select(label, weight, *[e.alias(n) for n, e in dummies.items()])
    cells = design_cells(design, list(dummies), label=label, weight=weight)
    fit = fit_logistic(cells, list(dummies), weight_scale="mean1")["all"]
    beta = dict(zip(fit.terms, fit.coef[1:]))
    positive = [b for b in beta.values() if b > 0]
    unit = min(positive) if positive else 1.0
    coef, points = {}, {}
    for v, lvls in levels.items():
        coef[v] = {lvls[0]: 0.0}
        points[v] = {lvls[0]: 0}
        for lvl in lvls[1:]:
            b = float(beta[f"{v}={lvl}"])
            coef[v][lvl] = b
            points[v][lvl] = int(round(b / unit))
    return Scorecard(levels, coef, points, unit)


@dataclass
class RiskBands:
    """Right-closed point bands (first also holds its lower edge) with their fitted risk."""
    edges: list
    table: DataFrame

    def band(self, total: Column) -> Column:
        """0-based band of a total; totals beyond the end edges fall in the end bands."""
        inner = self.edges[1:-1]
        expr = F.lit(0)
        for e in inner:
            expr = expr + F.when(total > F.lit(float(e)), 1).otherwise(0)
        return F.when(total.isNull(), None).otherwise(expr).cast("int")


def calibrate_bands(scored: DataFrame, n_bands: int = 8, total: str = "total", label: str = "y",
                    weight: str = "w") -> RiskBands:
    """Edges at the distinct unweighted quantiles of totals (ends opened); weighted risk per band."""
    rows = scored.filter(F.col(total).isNotNull())
    counts = rows.groupBy(F.col(total).cast("double").alias("_t")).agg(F.count(F.lit(1)).alias("_c"))
    q = quantiles_from_counts(counts, [], "_t", "_c", [i / n_bands for i in range(n_bands + 1)]).collect()
    edges = sorted({r["quantile"] for r in q})
    edges = [float("-inf")] + edges[1:-1] + [float("inf")] if len(edges) > 1 else [float("-inf"), float("inf")]
    bands = RiskBands(edges, None)
    w = F.col(weight).cast("double")
    per = rows.withColumn("band", bands.band(F.col(total))).groupBy("band").agg(
        F.min(total).cast("int").alias("points_min"), F.max(total).cast("int").alias("points_max"),
        F.count(F.lit(1)).alias("n"), (F.sum(w * F.col(label)) / F.sum(w)).alias("risk"))
    edge_arr = F.array(*[F.lit(e) for e in edges])
    bands.table = per.select("band", F.element_at(edge_arr, F.col("band") + 1).alias("lo"),
                             F.element_at(edge_arr, F.col("band") + 2).alias("hi"),
                             "points_min", "points_max", "n", "risk")
    return bands


def strict_json_safe(df: DataFrame) -> DataFrame:
    """Map +inf to 1e12, -inf to -1e12 and NaN to null in every double, nested values included."""
    from pyspark.sql import types as T

    def fix(col: Column, dtype):
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = col.cast("double")
            return (F.when(F.isnan(c), F.lit(None).cast("double")).when(c == float("inf"), F.lit(1e12))
                    .when(c == float("-inf"), F.lit(-1e12)).otherwise(c))
        if isinstance(dtype, T.ArrayType):
            return F.transform(col, lambda e: fix(e, dtype.elementType))
        if isinstance(dtype, T.StructType):
            return F.when(col.isNull(), None).otherwise(
                F.struct(*[fix(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
        if isinstance(dtype, T.MapType):
            return F.transform_values(col, lambda k, v: fix(v, dtype.valueType))
        return col
    return df.select(*[fix(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def write_strict_json(df: DataFrame, path: str) -> None:
    """JSON lines that any parser accepts, keeping null fields."""
    strict_json_safe(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
