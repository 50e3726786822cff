"""Mix sources to target weights by Pareto order sampling.

Each source gets a target size from its weight.  Every document of a source
is taken as often as the target holds the source whole; the rest of the target
is a sample without repeats.  For it, documents are ranked by their random
odds divided by their inclusion odds, and the lowest ranks are taken until the
rest is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import broadcast_if_small, read_table, saved, words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources take the weights in turn, in code point order with null last.
    Together the targets make ``share`` times all sizes; a target stops at
    ``most`` times its source, and what lies above is shared again by weight.
    The level at which all targets add up is found by filling the sources in
    the order in which they reach their limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    full_at = F.col("limit") / F.col("w")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (weighed.withColumn("limit", most * F.col("source_size")).withColumn("full_at", full_at)
              .withColumn("left", share * F.sum("source_size").over(everything) - F.sum("limit").over(order) + F.col("limit"))
              .withColumn("open", F.sum("w").over(everything) - F.sum("w").over(order) + F.col("w"))
              .withColumn("level", F.col("left") / F.col("open")))
    level = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("w"))
    return levels.select("source", "source_size", target.alias("target"))


def rank(inclusion: Column, draw: Column) -> Column:
    """Pareto rank: the odds of the random draw over the odds of inclusion."""
    return draw / (1 - draw) / (inclusion / (1 - inclusion))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``_size`` in words and ``_draw``, a random number in (0, 1) that only id and text decide."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    return docs.withColumns({"_size": F.size(words(F.col("text"))).cast("long"), "_draw": draw})


def _plan(rows: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``whole`` copies and ``cut``.

    ``rows`` has ``source``, ``_size`` and ``_draw``.  A document's extra copy
    is taken if its rank is at most ``cut``.  The cut is found in two steps, a
    histogram of ranks per source and then the one bin in which the target is
    reached, so no task orders a whole source.
    """
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"))
    # rounded, so that a target of whole copies leaves no sliver of a sample
    per_copy = F.round(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)), 9)
    plan = (source_targets(sizes, weights, share, most)
            .withColumn("whole", F.floor(per_copy)).withColumn("inclusion", per_copy - F.col("whole"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = saved(plan.withColumnRenamed("source", "_source"))
    small = broadcast_if_small(plan)
    ranked = (rows.join(small.where("inclusion > 0"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("rank", rank(F.col("inclusion"), F.col("_draw")))
              .withColumn("bin", F.floor(BINS * F.col("rank") / (1 + F.col("rank")))))
    bins = ranked.groupBy("_source", "rest", "bin").agg(F.sum("_size").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("_source").orderBy("bin"))
    crossed = (bins.withColumn("upto", upto).where("upto > rest").groupBy("_source")
               .agg(F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("before"))).alias("at"))
               .select(F.col("_source").alias("s"), F.col("at.bin").alias("cut_bin"), "at.before"))
    within = ranked.join(broadcast_if_small(saved(crossed)), F.col("_source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("cut_bin")))
    filled = F.col("before") + F.sum("_size").over(Window.partitionBy("_source").orderBy("rank")) - F.col("_size") / 2
    cuts = (within.withColumn("fits", filled < F.col("rest")).groupBy("s")
            .agg(F.max(F.when(F.col("fits"), F.col("rank"))).alias("last"), F.min("cut_bin").alias("cut_bin")))
    lowest = F.col("cut_bin") / F.lit(float(BINS))
    cuts = cuts.select("s", F.coalesce("last", lowest / (1 - lowest) * (1 - 1e-12)).alias("found"))
    cut = F.when(F.col("inclusion") > 0, F.coalesce("found", F.lit(float("inf")))).otherwise(F.lit(-1.0))
    return saved(plan.join(cuts, F.col("_source").eqNullSafe(F.col("s")), "left")
                 .select("_source", "source_size", "target", "whole", "inclusion", cut.alias("cut")))


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of its source and ``_copies`` to every row."""
    extra = (F.col("inclusion") > 0) & (rank(F.col("inclusion"), F.col("_draw")) <= F.col("cut"))
    return (rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", F.col("whole") + F.when(extra, 1).otherwise(0)))


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
               most: int = MOST_COPIES, seed: int = 9) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words of the text,
    none for a null text), ``source_size``, ``target`` (its source's) and
    ``taken`` (words the mix takes, copies counted).  A null source is a
    source of its own.  Rows equal in id and text share one draw and thus one
    decision.  A source without words has target 0.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = saved(_sized(docs.select("doc_id", "text", "source"), seed).drop("text"))
    return _copies(rows, _plan(rows, weights, share, most)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_copies") * F.col("_size")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
        most: int = MOST_COPIES, seed: int = 9) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns kept."""
    rows = saved(_sized(docs.select("doc_id", "text", "source"), seed).drop("text"))
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")
    taken = _copies(_sized(whole, seed), _plan(rows, weights, share, most)).where("_copies > 0")
    return taken.select("_row", F.explode(F.expr("sequence(1, _copies)"))).select("_row.*")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that the production mix takes of every document."""
    return mix_report(read_table(spark, table_dir, "documents"))
