import os

import pytest
from pyspark.sql import functions as F


def test_refresh_incremental_equals_one_run(spark, sf0001, scratch):
    from riskframe.plans import refresh
    from riskframe.plans.estimates import state_prevalence_estimates
    names = sorted(r[0] for r in spark.read.parquet(os.path.join(sf0001, "responses.parquet"))
                   .select("batch_file").distinct().collect())
    state = os.path.join(scratch, "refresh")
    refresh.survey_refresh(spark, sf0001, names[: len(names) // 2], state)
    refresh.survey_refresh(spark, sf0001, names[: len(names) // 2], state)
    out = refresh.survey_refresh(spark, sf0001, names, state)
    want = state_prevalence_estimates(spark, sf0001)
    cols = ["wave", "state_code", "n", "p", "se_design", "n_eff"]
    a = {(r["wave"], r["state_code"]): r for r in out.select(*cols).collect()}
    b = {(r["wave"], r["state_code"]): r for r in want.select(*cols).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["n"] == b[k]["n"]
        assert a[k]["p"] == pytest.approx(b[k]["p"], rel=1e-12)


def test_refresh_merges_only_what_its_tables_read(spark, sf0001, scratch, monkeypatch):
    from riskframe.plans import extract, refresh
    rows = spark.read.parquet(os.path.join(sf0001, "responses.parquet"))
    one = spark.createDataFrame(rows.limit(1).collect(), rows.schema)
    keyless = one.withColumn("record_id", F.lit(None).cast("bigint"))
    root, state, want = (os.path.join(scratch, d) for d in ("tables", "state", "want"))
    rows.unionByName(one).unionByName(keyless).unionByName(keyless).write.parquet(os.path.join(root, "responses.parquet"))
    os.symlink(os.path.join(sf0001, "jurisdictions.parquet"), os.path.join(root, "jurisdictions.parquet"))
    merged, saved = [], refresh.saved
    monkeypatch.setattr(refresh, "saved", lambda df: merged.append(saved(df)) or merged[-1])
    refresh.survey_refresh(spark, root, state_dir=state)
    assert not {"interviewer_note", "batch_file", "interview_ts", "received_ts"} & set(merged[0].columns)
    assert merged[0].where("excluded_at IS NOT NULL AND age_band IS NOT NULL").isEmpty()
    extract.write_extract_outputs(spark, root, want)
    for name in ("kept", "excluded", "cascade"):
        a = spark.read.parquet(os.path.join(state, "extract", name))
        b = spark.read.parquet(os.path.join(want, name)).select(a.columns)
        assert a.dtypes == b.dtypes and a.count() > 0
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_runs_as_many_jobs_for_many_deliveries(spark, sf0001, scratch):
    from riskframe.plans import refresh
    rows = spark.read.parquet(os.path.join(sf0001, "responses.parquet"))
    jobs = {}
    for n in (2, 40):
        root = os.path.join(scratch, f"tables{n}")
        rows.withColumn("batch_file", F.concat(F.lit("00"), (F.col("record_id") % n).cast("string"))) \
            .write.parquet(os.path.join(root, "responses.parquet"))
        os.symlink(os.path.join(sf0001, "jurisdictions.parquet"), os.path.join(root, "jurisdictions.parquet"))
        spark.sparkContext.setJobGroup(f"refresh{n}", "")
        refresh.survey_refresh(spark, root, state_dir=os.path.join(scratch, f"state{n}"))
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"refresh{n}"))
        assert len([d for d in os.listdir(os.path.join(scratch, f"state{n}", "ledger")) if d.startswith("delivery=00")]) == n
        kept = spark.read.parquet(os.path.join(scratch, f"state{n}", "extract", "kept")).count()
        assert kept + spark.read.parquet(os.path.join(scratch, f"state{n}", "extract", "excluded")).count() == \
            rows.select("record_id").distinct().count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[40] <= jobs[2] + 5
