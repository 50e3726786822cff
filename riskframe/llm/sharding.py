"""Reproducible shuffle of a corpus into shards by a computable permutation.

Rows are numbered in key order and the numbers are permuted by a Feistel
network, so a row's shard and slot follow from its number alone: any slot can
be traced back, and the same table always gives the same shards.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved

ROUNDS = 4


def row_numbers(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 in the order of ``order``, without one task seeing all rows.

    Rows are range-partitioned and sorted; each partition's first number is
    the count of the rows in the partitions before it.
    """
    placed = saved(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part, index = F.shiftrightunsigned(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_part", before.alias("_start"))
    # one row per partition of the sorted table
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + index).drop("_part", "_start"))


def _feistel(df: DataFrame, name: str, side: int, seed: int) -> DataFrame:
    """Permute the numbers 0 to ``side`` squared - 1 in column ``name``."""
    df = df.withColumns({"_left": F.expr(f"`{name}` div {side}"), "_right": F.col(name) % side})
    for r in range(ROUNDS):
        mixed = (F.col("_left") + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), F.col("_right")), F.lit(side))) % side
        df = df.withColumns({"_left": F.col("_right"), "_right": mixed})
    return df.withColumn(name, F.col("_left") * side + F.col("_right")).drop("_left", "_right")


def permute(df: DataFrame, name: str, count: int, seed: int) -> DataFrame:
    """Permute the numbers 0 to ``count`` - 1 in column ``name``.

    The network works on the next square number.  An image at or above
    ``count`` is permuted again until it falls below ("cycle walking").  How
    often that is needed is found from the few numbers above ``count``: it is
    done when walking no longer changes how many of them remain above, as
    those left only lead to one another.
    """
    side = isqrt(max(count - 1, 0)) + 1
    df = _feistel(df, name, side, seed)
    above = df.sparkSession.range(count, side * side).withColumnRenamed("id", name)
    left = side * side - count
    while left:
        above = saved(_feistel(above, name, side, seed).where(F.col(name) >= count))
        before, left = left, above.count()
        if left == before:
            break
        walked = _feistel(df.withColumn("_from", F.col(name)), name, side, seed)
        df = walked.withColumn(name, F.when(F.col("_from") < count, F.col("_from")).otherwise(F.col(name))).drop("_from")
    return df


def shard(docs: DataFrame, shards: int = 8, seed: int = 20) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts differ by at most one.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``law`` ("rows"), ``shard``, ``slot``
    (gapless from 0 in each shard) and ``grown_shard`` (null: another shard
    count deals anew).  A null text has no bytes and checksum 0.  Rows equal
    in id and text take neighbouring numbers before the shuffle and are told
    apart by slot only.  Other columns are ignored; an empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    numbered = row_numbers(rows, ["doc_id", "text_crc32", "size"], "number")
    dealt = permute(numbered, "number", numbered.count(), seed)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                        (F.col("number") % shards).cast("int").alias("shard"),
                        F.expr(f"number div {shards}").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards."""
    return shard(read_table(spark, table_dir, "documents"))
