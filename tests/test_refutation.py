"""Shuffled treatments and order-free fingerprints."""

from riskframe.plans import regression


def test_a_shuffle_keeps_the_values_and_breaks_their_link(spark):
    rows = spark.range(400).selectExpr("id as record_id", "id * 2 as active", "id as y")
    got = regression.with_shuffled(rows, "active", "x").toPandas()
    assert sorted(got.active) == list(range(0, 800, 2)) and got.record_id.is_unique
    assert (got.active == 2 * got.y).sum() == 0 and abs(got.active.corr(got.y)) < 0.2
    again = regression.with_shuffled(rows.repartition(5), "active", "x").toPandas()
    assert dict(zip(got.record_id, got.active)) == dict(zip(again.record_id, again.active))


def test_a_placebo_has_no_effect(spark, sf001):
    got = regression.refute_effect(spark, sf001).toPandas().set_index("test")
    assert got.loc["placebo", "lo"] < 1 < got.loc["placebo", "hi"] and got.loc["adjusted", "or"] == got.loc["adjusted", "adjusted_or"]
    assert got.loc["placebo", "n"] == got.loc["adjusted", "n"] > got.loc["half", "n"]
