"""What the writers leave behind, read back."""

import pytest

from riskframe.plans import estimates, scorecard, unsupervised


def test_panel_and_points(spark, sf0001, scratch):
    estimates.write_policy_panel(spark, sf0001, f"{scratch}/panel")
    assert spark.read.parquet(f"{scratch}/panel").count() == estimates.policy_panel(spark, sf0001).count()
    scorecard.write_scorecard(spark, sf0001, scratch)
    points = spark.read.parquet(f"{scratch}/points").toPandas()
    assert set(points.variable) == {"age", "bmi", "health", "bp", "chol", "sex"}
    assert spark.read.parquet(f"{scratch}/bands").count() > 0


def test_correspondence_coordinates_are_centred(spark, sf0001, scratch):
    unsupervised.write_correspondence(spark, sf0001, scratch)
    rows = spark.read.parquet(f"{scratch}/coordinates").toPandas()
    inertia = spark.read.parquet(f"{scratch}/inertia").toPandas().set_index("axis").inertia
    assert rows.dim1.mean() == pytest.approx(0, abs=1e-9) and rows.dim1.var(ddof=0) == pytest.approx(inertia[1])
