"""Scheduled refresh: take in deliveries, rebuild the extract, publish jurisdiction estimates.

State lives in one folder: ``current/delivery=<name>`` holds each delivery's
rows (written with overwrite, so a rerun rewrites the same content),
``ledger/delivery=<name>`` records a delivery as taken in only after its rows
are written, ``extract/`` holds the kept, excluded and cascade tables, and
``estimates/v=<n>`` the published estimates, each written to a staging
folder first and renamed into place, so readers never see a partial table.
A run stopped at any point and started again converges to the same result,
and deliveries taken in over several runs give the result of one run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from riskframe.functions import codes
from riskframe.plans.estimates import state_prevalence_from
from riskframe.plans.extract import exclusion_cascade_from
from riskframe.session import checkpoint_dir, saved
from riskframe.sources.current import latest_versions
from riskframe.sources.tables import RESPONSES_SCHEMA, read_table

DELIVERY = StructType([StructField("delivery", StringType())])
# What the extract and the estimates read of a record besides its analysis values.
MERGED = ["record_id", "revision", "wave", "state_code", "stratum", "psu", "final_weight", "diabetes_code"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _exists(spark, path) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def _listdir(spark, path) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def _rename(spark, src, dst) -> None:
    fs, p, jvm = _fs(spark, src)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dst).getParent())
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise RuntimeError(f"could not publish {src} to {dst}")


def _taken(spark: SparkSession, ledger: str) -> DataFrame:
    """Names of the deliveries that were taken in."""
    if not _exists(spark, ledger):
        return spark.createDataFrame([], DELIVERY)
    return spark.read.schema(StructType([StructField("taken", BooleanType()), *DELIVERY])).parquet(ledger).select("delivery")


def _write_deliveries(rows: DataFrame, folder: str) -> None:
    """Write all deliveries in one job, a folder each; those of other deliveries stay."""
    rows.hint("rebalance", "delivery").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(folder)


def refresh(spark: SparkSession, root: str, state_dir: str, deliveries=None) -> DataFrame:
    responses = read_table(spark, root, "responses")
    if deliveries is None:
        deliveries = [r[0] for r in responses.select("batch_file").distinct().collect()]
    ledger, store = os.path.join(state_dir, "ledger"), os.path.join(state_dir, "current")
    named = spark.createDataFrame([(name,) for name in sorted(set(deliveries))], "delivery string")
    new = named.join(_taken(spark, ledger), "delivery", "left_anti").persist()
    if not new.isEmpty():
        delivered = responses.join(F.broadcast(new), F.col("batch_file") == F.col("delivery"))
        _write_deliveries(latest_versions(delivered, ["delivery", "record_id"]), store)
        _write_deliveries(new.withColumn("taken", F.lit(True)), ledger)
    new.unpersist()
    rows = spark.read.schema(StructType([*RESPONSES_SCHEMA, *DELIVERY])).parquet(store)
    taken = rows.join(F.broadcast(_taken(spark, ledger)), "delivery", "left_semi")
    # Records are recoded before they are merged, so that discarded ones travel without answers.
    stepped = taken.select(*MERGED, codes.exclusion_step().alias("excluded_at"), *codes.recoded_columns())
    answers = [F.when(F.col("excluded_at").isNull(), F.col(c)).alias(c) for c in codes.ANALYSIS_COLUMNS]
    # the extract and the estimates read the merged records several times
    current = saved(latest_versions(stepped.select(*MERGED, "excluded_at", *answers)))
    extract_dir = os.path.join(state_dir, "extract")
    current.filter(F.col("excluded_at").isNull()).select("record_id", "wave", *codes.ANALYSIS_COLUMNS) \
        .write.mode("overwrite").parquet(os.path.join(extract_dir, "kept"))
    current.filter(F.col("excluded_at").isNotNull()).select("record_id", "wave", "excluded_at") \
        .write.mode("overwrite").parquet(os.path.join(extract_dir, "excluded"))
    exclusion_cascade_from(current).write.mode("overwrite").parquet(os.path.join(extract_dir, "cascade"))
    estimates = state_prevalence_from(current, read_table(spark, root, "jurisdictions"))
    staging = os.path.join(state_dir, f"staging-{uuid.uuid4().hex}")
    estimates.write.parquet(staging)
    versions = [int(v.split("=")[1]) for v in _listdir(spark, os.path.join(state_dir, "estimates")) if v.startswith("v=")]
    target = os.path.join(state_dir, "estimates", f"v={max(versions, default=0) + 1}")
    _rename(spark, staging, target)
    return spark.read.parquet(target)


def survey_refresh(spark: SparkSession, root: str, deliveries=None, state_dir: str | None = None) -> DataFrame:
    """Take in deliveries, rebuild the extract and publish jurisdiction estimates (resumable).

    With no ``state_dir`` a fresh folder under ``spark.checkpoint.dir`` is
    used, so the call takes in every delivery of ``root``.
    """
    state_dir = state_dir or os.path.join(checkpoint_dir(spark), f"survey-refresh-{uuid.uuid4().hex}")
    return refresh(spark, root, state_dir, deliveries)
