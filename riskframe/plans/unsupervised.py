"""Unsupervised views of the respondents: correspondence analysis, phenotype clusters, outcome rules."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.isolation import isolation_score
from riskframe.operators.ordered import exact_quantiles
from riskframe.plans import common
from riskframe.plans.extract import WIDE_FEATURES, wide_feature_build
from riskframe.session import saved

MCA_VARIABLES = ["bp", "chol_high", "smoked", "active", "fruit", "veg", "gen_health", "walk"]


def _category(v: str):
    return F.concat(F.lit(f"{v}="), F.col(v).cast("string"))


def mca(rows: DataFrame, variables: list[str], size: str | None = None) -> dict:
    """Multiple correspondence analysis from the Burt table.

    Rows are first counted per combination of answers; ``size`` names the
    column that holds these counts where that is done.  The J x J co-occurrence
    counts of the observed categories come from one Spark aggregate over the
    combinations; the small
    eigenproblem of S'S = D_c^-1/2 (B / (n Q^2) - c c') D_c^-1/2 runs on the
    driver.  Returns inertias, categories, column masses and the
    eigenvectors used for row coordinates.
    """
    q = len(variables)
    counted = rows.withColumnRenamed(size, "_n") if size else saved(rows.groupBy(*variables).agg(F.count(F.lit(1)).alias("_n")))
    cats = counted.select(F.array(*[_category(v) for v in variables]).alias("_c"), "_n")
    pairs = cats.select(F.explode("_c").alias("a"), "_c", "_n").select("a", F.explode("_c").alias("b"), "_n")
    burt = pairs.groupBy("a", "b").agg(F.sum("_n").alias("count")).collect()
    n = counted.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    names = sorted({r["a"] for r in burt})
    idx = {c: i for i, c in enumerate(names)}
    B = np.zeros((len(names), len(names)))
    for r in burt:
        B[idx[r["a"]], idx[r["b"]]] = r["count"]
    c = np.diag(B) / (n * q)
    M = B / (n * q * q) - np.outer(c, c)
    dc = 1.0 / np.sqrt(c)
    SS = dc[:, None] * M * dc[None, :]
    vals, vecs = np.linalg.eigh(SS)
    order = np.argsort(vals)[::-1]
    return {"inertia": vals[order], "vectors": vecs[:, order], "categories": names, "masses": c,
            "total": (len(names) - q) / q, "n": n, "q": q}


def mca_inertia(spark: SparkSession, root: str, axes: int = 6) -> DataFrame:
    """Principal inertias of lifestyle and health categories, their shares and cumulative shares."""
    res = mca(common.extract(spark, root), MCA_VARIABLES)
    inertia = res["inertia"][:axes]
    share = inertia / res["total"]
    rows = [(i + 1, float(inertia[i]), float(share[i]), float(share[: i + 1].sum())) for i in range(len(inertia))]
    return spark.createDataFrame(rows, "axis int, inertia double, share double, cumulative double")


def mca_poles(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The categories at each pole of the first two axes (by column principal coordinate)."""
    res = mca(common.extract(spark, root), MCA_VARIABLES)
    coords = res["vectors"] / np.sqrt(res["masses"])[:, None] * np.sqrt(np.maximum(res["inertia"], 0))[None, :]
    out = []
    for axis in (0, 1):
        order = np.argsort(coords[:, axis])
        for pole, sel in (("negative", order[:k]), ("positive", order[::-1][:k])):
            for rank, j in enumerate(sel):
                out.append((axis + 1, pole, rank + 1, res["categories"][j], float(coords[j, axis])))
    return spark.createDataFrame(out, "axis int, pole string, rank int, category string, coordinate double")


def _add_dim(k: int):
    return lambda acc, v: acc + F.element_at(v, k + 1)


def row_coordinates(rows: DataFrame, res: dict, axes: int) -> DataFrame:
    """Row principal coordinates: the mean over a row's categories of V_jk / sqrt(c_j)."""
    table = res["vectors"][:, :axes] / np.sqrt(res["masses"])[:, None]
    entries = []
    for j, name in enumerate(res["categories"]):
        entries += [F.lit(name), F.array(*[F.lit(float(x)) for x in table[j]])]
    lookup = F.create_map(*entries)
    cats = F.array(*[_category(v) for v in MCA_VARIABLES])
    vecs = F.transform(cats, lambda c: F.element_at(lookup, c))
    coord = [F.aggregate(vecs, F.lit(0.0), _add_dim(k)) / res["q"] for k in range(axes)]
    return rows.select("*", *[coord[k].alias(f"dim{k + 1}") for k in range(axes)])


def write_correspondence(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the inertias, the categories at the poles and every record's coordinates on the first two axes."""
    rows = common.extract(spark, root)
    row_coordinates(rows, mca(rows, MCA_VARIABLES), 2).select("record_id", "dim1", "dim2").write.mode("overwrite").parquet(f"{out_dir}/coordinates")
    mca_inertia(spark, root).write.mode("overwrite").parquet(f"{out_dir}/inertia")
    mca_poles(spark, root).write.mode("overwrite").parquet(f"{out_dir}/poles")


def isolation_scores(spark: SparkSession, root: str, top: float = 0.05) -> DataFrame:
    """How unusual each respondent's answers are together, the most unusual ``top`` share flagged."""
    scored = saved(isolation_score(wide_feature_build(spark, root), WIDE_FEATURES, "record_id").select("record_id", "score"))
    limit = exact_quantiles(scored, [], "score", [1 - top]).select("quantile")  # one row
    return scored.crossJoin(F.broadcast(limit)).select("record_id", "score", (F.col("score") >= F.col("quantile")).alias("unusual"))


def phenotypes(spark: SparkSession, root: str, k: int = 5, starts: int = 10, axes: int = 6) -> DataFrame:
    """Five k-means phenotypes on correspondence coordinates: size, weighted prevalence, modal answers.

    Respondents with the same answers share their coordinates, so each
    combination of answers is one point that weighs as much as its respondents.
    """
    w = F.col("final_weight")
    points = saved(common.extract(spark, root, extra=["final_weight"]).groupBy(*MCA_VARIABLES).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("w"), F.sum(F.when(F.col("diabetes") == 2, w).otherwise(0.0)).alias("w_cases")))
    res = mca(points, MCA_VARIABLES, "n")
    coords = row_coordinates(points, res, axes)
    data = VectorAssembler(inputCols=[f"dim{i + 1}" for i in range(axes)], outputCol="_x").transform(coords).persist()
    best = None
    for seed in range(starts):
        model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster", weightCol="n").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    clustered = best[1].transform(data).drop("_x")
    sizes = clustered.groupBy("cluster").agg(F.sum("n").alias("size"), F.try_divide(F.sum("w_cases"), F.sum("w")).alias("prevalence"))
    stack = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("value"))
                                for v in MCA_VARIABLES]))
    long = clustered.select("cluster", "n", stack.alias("s")).select("cluster", "n", "s.*")
    counts = long.groupBy("cluster", "variable", "value").agg(F.sum("n").alias("count"))
    top = Window.partitionBy("cluster", "variable").orderBy(F.col("count").desc(), F.col("value").asc())
    modes = counts.withColumn("_r", F.row_number().over(top)).filter("_r = 1")
    out = modes.join(sizes, "cluster").select(F.col("cluster").cast("int").alias("cluster"), "variable", "size",
                                               "prevalence", F.col("value").alias("mode"),
                                               (F.col("count") / F.col("size")).alias("mode_share"))
    found = out.collect()  # one row per cluster and variable
    data.unpersist()
    return spark.createDataFrame(found, out.schema)


def rule_items() -> dict:
    """Risk items present when true, and the outcome item."""
    return {
        "bp": F.col("bp") == 1, "chol_high": F.col("chol_high") == 1, "smoked": F.col("smoked") == 1,
        "inactive": F.col("active") == 0, "no_fruit": F.col("fruit") == 0, "no_veg": F.col("veg") == 0,
        "heavy_drink": F.col("heavy_drink") == 1, "walk": F.col("walk") == 1, "heart": F.col("heart") == 1,
        "stroke": F.col("stroke") == 1, "obese": F.col("bmi") >= 30, "poor_health": F.col("gen_health") >= 4,
        "age_65plus": F.col("age_band") >= 10, "low_income": F.col("income") <= 3,
        "uninsured": F.col("insured") == 0, "diabetes": F.col("diabetes") == 2,
    }


def outcome_rules(spark: SparkSession, root: str, min_support: float = 0.02, top: int = 15) -> DataFrame:
    """Rules {two or more risk items} -> diabetes with support, confidence and lift (FP-growth)."""
    items = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                      for name, c in rule_items().items()]))
    tx = common.extract(spark, root).select(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(tx)
    rules = model.associationRules.filter(
        (F.col("consequent") == F.array(F.lit("diabetes"))) & (F.size("antecedent") >= 2) & (F.col("lift") >= 1)
        & (F.col("support") >= min_support))
    rules = rules.select(F.array_sort("antecedent").alias("antecedent"), "support", "confidence", "lift")
    ordered = rules.orderBy(F.col("lift").desc(), F.col("support").desc(), F.array_join("antecedent", ","))
    return ordered.limit(top)


