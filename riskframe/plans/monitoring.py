"""Monitoring at scale: distinct records and answer patterns, and weighted BMI percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ordered import collapse, prefix_sums
from riskframe.plans import common
from riskframe.sources.tables import ANSWER_COLUMNS, read_table

# Groups whose sketch estimate is below this are recounted exactly.
EXACT_BELOW = 200
SKETCH_RSD = 0.004


def pattern_hash():
    """64-bit hash of the 22 answer codes, a null being its own value."""
    return F.xxhash64(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in ANSWER_COLUMNS]))


def approx_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records and distinct answer patterns per (wave, jurisdiction).

    HyperLogLog++ sketches (relative SD 0.4%) give the counts in one partial
    aggregate; groups whose estimate is small are recounted exactly, so small
    groups are never approximate.
    """
    rows = read_table(spark, root, "responses").select("wave", "state_code", "record_id", pattern_hash().alias("_p"))
    est = rows.groupBy("wave", "state_code").agg(
        F.approx_count_distinct("record_id", SKETCH_RSD).alias("records"),
        F.approx_count_distinct("_p", SKETCH_RSD).alias("patterns"))
    small = est.filter((F.col("records") < EXACT_BELOW) | (F.col("patterns") < EXACT_BELOW)).select("wave", "state_code")
    exact = rows.join(small, ["wave", "state_code"], "left_semi").groupBy("wave", "state_code").agg(
        F.count_distinct("record_id").alias("_er"), F.count_distinct("_p").alias("_ep"))
    out = est.join(exact, ["wave", "state_code"], "left")
    return out.select("wave", "state_code",
                      F.when(F.col("records") < EXACT_BELOW, F.col("_er")).otherwise(F.col("records")).cast("bigint").alias("records"),
                      F.when(F.col("patterns") < EXACT_BELOW, F.col("_ep")).otherwise(F.col("patterns")).cast("bigint").alias("patterns"))


PERCENTILE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_bmi_percentiles(spark: SparkSession, root: str, levels=PERCENTILE_LEVELS) -> DataFrame:
    """Weighted BMI percentiles per (wave, jurisdiction).

    The value at level q is the smallest observed BMI whose cumulative weight
    share reaches q, read from exact prefix sums over distinct values, so it
    satisfies the rank-error promise with no error at all.
    """
    rows = common.current(spark, root).filter(F.col("bmi_x100").isNotNull() & (F.col("final_weight") > 0)) \
        .select("wave", "state_code", "bmi_x100", F.col("final_weight").alias("w"))
    dist = collapse(rows, ["wave", "state_code"], "bmi_x100", {"sw": F.sum("w")})
    pref = prefix_sums(dist, ["wave", "state_code"], "bmi_x100", ["sw"])
    tot = dist.groupBy("wave", "state_code").agg(F.sum("sw").alias("_t"))
    lv = spark.createDataFrame([(float(q),) for q in levels], "level double")
    j = pref.join(tot, ["wave", "state_code"]).crossJoin(F.broadcast(lv)) \
        .filter(F.col("cum_sw") >= F.col("level") * F.col("_t"))
    return j.groupBy("wave", "state_code", "level").agg((F.min("bmi_x100") / 100.0).alias("value"))
