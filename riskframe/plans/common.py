"""Inputs shared by the analyses: current records, recoded tables, scored rows.

Every function takes the session and the folder holding the tables and
returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import codes
from riskframe.functions.scores import scored_outcomes
from riskframe.sources.current import current_responses
from riskframe.sources.tables import read_table

DESIGN = ["record_id", "wave", "stratum", "psu", "final_weight"]


def current(spark: SparkSession, root: str) -> DataFrame:
    return current_responses(spark, root)


def recoded(current_rows: DataFrame, extra=()) -> DataFrame:
    """All records with the 22 analysis columns; invalid codes become null."""
    return current_rows.select(*DESIGN, *codes.recoded_columns(), *extra)


def keep_all(spark: SparkSession, root: str, extra=()) -> DataFrame:
    return recoded(current(spark, root), extra)


def with_exclusion(current_rows: DataFrame) -> DataFrame:
    """Records with their first failing discard step (null when kept)."""
    return current_rows.select("*", codes.exclusion_step().alias("excluded_at"))


def extract(spark: SparkSession, root: str, extra=()) -> DataFrame:
    """Complete valid records with the 22 recoded columns."""
    rows = with_exclusion(current(spark, root)).filter(F.col("excluded_at").isNull())
    return rows.select("record_id", "wave", *[codes.recode(c) for c in codes.ANALYSIS_COLUMNS], *extra)


def binary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Recoded records with diabetes 0 or 2 (y = 1 for 2) and a positive weight (w)."""
    rows = keep_all(spark, root)
    return (rows.filter(F.col("diabetes").isin(0, 2) & (F.col("final_weight") > 0))
            .withColumn("y", (F.col("diabetes") == 2).cast("int"))
            .withColumn("w", F.col("final_weight")))


def scored(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Records with y (code 1 vs 2, 3) and the fixed screening score p."""
    return scored_outcomes(current(spark, root), keep=keep)


def weighted_outcomes(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Records with a positive weight w and y = 1 for code 1, 0 for 2 or 3."""
    cur = current(spark, root).filter(F.col("final_weight") > 0)
    return cur.select("*", codes.binary_outcome().alias("y"), F.col("final_weight").alias("w")) \
        .filter(F.col("y").isNotNull())


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
