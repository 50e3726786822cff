import os

import duckdb

from riskframe.plans import monitoring
from tests.conftest import data_dir


def test_group_counts_within_tolerance(spark, sf001):
    got = {(r["wave"], r["state_code"]): r for r in monitoring.approx_group_count(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
      SELECT wave, state_code, count(DISTINCT record_id) AS r,
        count(DISTINCT ({' || '.join(f"coalesce(CAST({c} AS VARCHAR), 'N') || '|'" for c in monitoring.ANSWER_COLUMNS)})) AS p
      FROM '{os.path.join(sf001, 'responses.parquet')}' GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for wave, state, r, p in exact:
        g = got[(wave, state)]
        for est, true in ((g["records"], r), (g["patterns"], p)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.02 * true


def test_bmi_percentiles_meet_rank_promise(spark, sf001):
    out = monitoring.approx_bmi_percentiles(spark, sf001).collect()
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW cur AS SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) rn
      FROM '{os.path.join(sf001, 'responses.parquet')}') WHERE rn = 1 AND bmi_x100 IS NOT NULL AND final_weight > 0""")
    for r in out[:200]:
        below, at, tot = con.execute(f"""SELECT sum(final_weight) FILTER (WHERE bmi_x100 / 100.0 < {r['value']}),
          sum(final_weight) FILTER (WHERE bmi_x100 / 100.0 <= {r['value']}), sum(final_weight) FROM cur
          WHERE wave = {r['wave']} AND state_code = {r['state_code']}""").fetchone()
        below = below or 0.0
        assert below / tot <= r["level"] + 0.01
        assert at / tot >= r["level"] - 0.01
