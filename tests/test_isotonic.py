import pytest

from riskframe.plans import evaluation


def test_isotonic_map_laws(spark, sf001):
    rows = sorted(evaluation.isotonic_calibration(spark, sf001).collect(), key=lambda r: r["p"])
    cal = [r["calibrated"] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(cal, cal[1:]))
    assert all(0 <= c <= 1 for c in cal)
    total_y = sum(r["n"] * r["observed"] for r in rows)
    assert sum(r["n"] * r["calibrated"] for r in rows) == pytest.approx(total_y, rel=1e-9)
