import pytest

from riskframe.plans import screens
from tests.conftest import check_against_sql


@pytest.mark.parametrize("name,key", [
    ("binary_screen", ["variable"]),
    ("ordinal_screen", ["variable"]),
    ("cramers_v_table", ["variable"]),
    ("cliffs_delta", ["wave"]),
    ("extract_vs_source_screen", ["variable"]),
])
def test_screen_matches_sql(spark, sf001, name, key):
    df = getattr(screens, name)(spark, sf001)
    sql = getattr(screens, name.upper() + "_SQL")
    check_against_sql(df, sf001, sql, key, tol=1e-8)


def test_binary_screen_scale_invariant(spark, sf0001):
    from pyspark.sql import functions as F
    from riskframe.operators.association import binary_screen
    from riskframe.plans.common import binary_rows
    rows = binary_rows(spark, sf0001)
    a = {r["variable"]: r for r in binary_screen(rows, ["bp", "sex"], "y", "w").collect()}
    b = {r["variable"]: r for r in binary_screen(rows.withColumn("w", F.col("w") * 1000), ["bp", "sex"], "y", "w").collect()}
    for v in a:
        for c in ("n_eff", "odds_ratio", "lo", "hi", "v"):
            assert a[v][c] == pytest.approx(b[v][c], rel=1e-9)


def test_odds_ratio_known_cells(spark):
    # Cells 30, 70, 10, 90 with unit weights give OR 3.857; a zero cell is undefined.
    rows = ([(1, 1)] * 30 + [(1, 0)] * 70 + [(0, 1)] * 10 + [(0, 0)] * 90)
    df = spark.createDataFrame(rows, "x int, y int")
    from riskframe.operators.association import binary_screen
    r = binary_screen(df, ["x"], "y", None).first()
    assert r["odds_ratio"] == pytest.approx(3.857142857, rel=1e-6)
    assert r["n_eff"] == pytest.approx(200)
    zero = spark.createDataFrame([(1, 1)] * 5 + [(0, 0)] * 5 + [(0, 1)] * 3, "x int, y int")
    assert binary_screen(zero, ["x"], "y", None).first()["odds_ratio"] is None


def test_cliffs_delta_laws(spark):
    from riskframe.operators.association import cliffs_delta
    a = [("a", float(v)) for v in range(100, 200)]
    b = [("b", float(v)) for v in range(0, 100)]
    df = spark.createDataFrame(a + b, "grp string, v double")
    assert cliffs_delta(df, [], "v", "grp").first()["delta"] == pytest.approx(1.0)
    swapped = spark.createDataFrame([("b" if g == "a" else "a", v) for g, v in a + b], "grp string, v double")
    assert cliffs_delta(swapped, [], "v", "grp").first()["delta"] == pytest.approx(-1.0)
    same = spark.createDataFrame([("a", float(v)) for v in range(50)] + [("b", float(v)) for v in range(50)],
                                 "grp string, v double")
    assert cliffs_delta(same, [], "v", "grp").first()["delta"] == pytest.approx(0.0)
