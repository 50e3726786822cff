import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.operators.ordered import exact_quantiles, prefix_sums


@pytest.mark.parametrize("buckets", [None, 1, 50, 700])
@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_match_brute_force(spark, buckets, descending):
    rng = random.Random(1)
    rows = [(g, v, rng.randint(0, 9)) for g in ("a", None) for v in {round(rng.expovariate(1) ** 3, 4) for _ in range(400)}]
    rows.append(("one", 5.0, 3))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build", "")
    out = prefix_sums(spark.createDataFrame(rows, "g string, v double, n int"), ["g"], "v", ["n"], descending, buckets)
    assert len(jobs.getJobIdsForGroup("build")) == 0
    spark.sparkContext.setJobGroup("run", "")
    want, total = {}, defaultdict(int)
    for g, v, n in sorted(rows, key=lambda r: r[1], reverse=descending):
        total[g] += n
        want[g, v] = total[g]
    assert {(r.g, r.v): r.cum_n for r in out.collect()} == want


def test_quantiles_over_the_whole_table(spark):
    rows = spark.range(1001).withColumn("v", F.col("id") * F.col("id"))
    got = {r.level: r.quantile for r in exact_quantiles(rows, [], "v", [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got == {0.0: 0.0, 0.25: 62500.0, 0.5: 250000.0, 1.0: 1000000.0}


def test_rows_do_not_search_all_edges(spark):
    distinct = spark.range(1000).select(F.col("id").alias("x"), F.lit(1).alias("n"))
    sums = prefix_sums(distinct, [], "x", ["n"], buckets=400)
    picking = [line for line in sums._jdf.queryExecution().optimizedPlan().toString().splitlines() if " % " in line]
    assert picking and all("AS _every" in line for line in picking)
    assert {r.x: r.cum_n for r in sums.collect()} == {x: x + 1 for x in range(1000)}
