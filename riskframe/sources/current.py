"""Current-record merging: one row per record, the latest correction wins.

Interview rows are delivered in batches.  A record can arrive again unchanged
(a redelivery) or as a higher revision (a correction).  The current version of
a record is its row of highest revision; exact repeats count once, and a lower
revision never replaces a higher one whatever the arrival order.  That rule is
a pure function of the set of rows delivered, so the merge is idempotent and
independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources.tables import RESPONSES_SCHEMA, read_table


def latest_versions(rows: DataFrame, key: str | list[str] = "record_id", version: str = "revision") -> DataFrame:
    """Keep the highest ``version`` row per ``key``.

    Written as ``row_number() = 1`` so Spark inserts a partial
    window-group-limit before the shuffle: each map task forwards at most one
    row per key, which keeps a hot key from landing whole in one task, and
    column pruning still reaches the scan.  Rows equal in key and version are
    copies, so the survivor among them is immaterial.
    """
    order = Window.partitionBy(key).orderBy(F.col(version).desc())
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).drop("_rank")


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every interview record of ``root``."""
    return latest_versions(read_table(spark, root, "responses"))


def merge_deliveries(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Merge newly delivered rows into a current table (same columns)."""
    rows = delivered if current is None else current.unionByName(delivered)
    return latest_versions(rows)


def read_deliveries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read delivery files with the declared interview schema (no inference)."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(*paths)
