"""Helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for narrow intermediate tables that several later steps read: a lost
    executor then costs a reread, not a recomputation.  The folder is the one
    in ``spark.checkpoint.dir``; only where that is unset does the shared
    warehouse folder serve instead.
    """
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder beside the checkpoints and read it from there."""
    path = f"{_shared_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(base or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambda functions."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a narrow table for broadcasting once its row count is known to be at most ``rows``."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
