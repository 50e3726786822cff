"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every analysis relies on.  Constraint propagation is switched off:
# the recoded tables carry dozens of CASE-derived columns, and inferring
# constraints over them costs seconds of planning per query while pushing
# down nothing the explicit filters do not already push.
ANALYSIS_CONF = {"spark.sql.constraintPropagation.enabled": "false"}

DEFAULT_CONF = {
    **ANALYSIS_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "riskframe", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The session time zone must be UTC: weekly windows and timestamp
    arithmetic are defined on UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply :data:`ANALYSIS_CONF` to a session (idempotent)."""
    for key, value in ANALYSIS_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming progress write there, so
    the folder has to be on storage every executor can reach.  The library
    never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    For results that several later steps read: they are planned anew without
    all that led to them, and a lost executor costs a reread.  Where no folder
    is set, one in the warehouse serves.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(base or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return df.checkpoint()
