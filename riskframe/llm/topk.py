"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions are cut into slices, each a list of partial scores.  First,
every block of candidates names its best entries per slice, and their full
scores give a cutoff that the k-th best score cannot lie below.  Second, an
entry can reach the cutoff only if one of its partial scores reaches an equal
share of it, so only such entries are collected.  Third, their scores are
summed up exactly and ranked.  No score is estimated and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved

SLICES = 4
NO_CUTOFF = -(1 << 63)
BLOCK = "width int, ids binary, cells binary, cutoffs binary"


def _packed(rows: int):
    """Pack rows of ``vec_id``, ``v`` and ``cutoff`` into blocks of at most ``rows`` vectors."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i:i + rows]
                width = int(part["v"].map(len).max())
                cells = np.zeros((len(part), width), np.int64)
                for row, v in zip(cells, part["v"]):
                    row[:len(v)] = v
                yield pd.DataFrame({"width": [width], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                                    "cells": [cells.tobytes()], "cutoffs": [part["cutoff"].to_numpy(np.int64).tobytes()]})

    return pack


def _matrices(pair) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids of a query block and a candidate block, and their partial scores by slice.

    The products are taken in the fastest number type that holds them exactly.
    """
    q_ids, ids = np.frombuffer(pair.q_ids, np.int64), np.frombuffer(pair.ids, np.int64)
    q = np.frombuffer(pair.q_cells, np.int64).reshape(len(q_ids), pair.q_width)
    x = np.frombuffer(pair.cells, np.int64).reshape(len(ids), pair.width)
    width = min(pair.q_width, pair.width)
    most = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(width, 1)
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    cuts = [slice(width * s // SLICES, width * (s + 1) // SLICES) for s in range(SLICES)]
    return q_ids, ids, [q[:, c].astype(kind) @ x[:, c].astype(kind).T for c in cuts]


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their row; ``rows`` is sorted."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows) < k


def _leading_scores(k: int):
    """Phase one: per query, the best full scores among the entries that lead a slice of the block."""
    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                q_ids, ids, parts = _matrices(pair)
                leads = np.zeros(parts[0].shape, bool)
                for part in parts:
                    top = np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k]
                    np.put_along_axis(leads, top, True, axis=1)
                leads &= q_ids[:, None] != ids[None, :]
                rows, cols = np.nonzero(leads)
                scores = sum(part[rows, cols] for part in parts).astype(np.int64)
                order = np.lexsort((-scores, rows))
                order = order[_best(rows[order], k)]
                yield pd.DataFrame({"query_id": q_ids[rows[order]], "score": scores[order]})

    return leading


def _sufficient_entries(k: int):
    """Phases two and three: the entries that can reach the cutoff, with their exact scores.

    A block hands on at most ``k`` entries per query, the best by score and
    then by id, so that masses of equal vectors stay where they are.
    """
    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                q_ids, ids, parts = _matrices(pair)
                cutoffs = np.frombuffer(pair.q_cutoffs, np.int64)
                can = np.maximum.reduce(parts) >= cutoffs[:, None] / SLICES
                can &= q_ids[:, None] != ids[None, :]
                rows, cols = np.nonzero(can)
                scores = sum(part[rows, cols] for part in parts).astype(np.int64)
                enough = np.flatnonzero(scores >= cutoffs[rows])
                order = enough[np.lexsort((ids[cols[enough]], -scores[enough], rows[enough]))]
                order = order[_best(rows[order], k)]
                yield pd.DataFrame({"query_id": q_ids[rows[order]], "vec_id": ids[cols[order]], "score": scores[order]})

    return sufficient


def _first(entries: DataFrame, k: int, *order) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return entries.withColumn("rank", place).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products of each query among all other vectors.

    Both tables have ``vec_id`` and ``v``, an integer array; missing trailing
    components count as zero.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by smaller ``vec_id``.  Blocks
    of queries meet blocks of candidates, so the memory of a task is bounded
    by the two block sizes.
    """
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = saved(vectors.withColumn("cutoff", F.lit(NO_CUTOFF)).mapInPandas(_packed(rows), BLOCK).repartition(tasks))

    def pairs(asked: DataFrame) -> DataFrame:
        packed = asked.select("vec_id", "v", "cutoff").mapInPandas(_packed(query_rows), BLOCK)
        return blocks.drop("cutoffs").crossJoin(packed.select(*[F.col(c).alias(f"q_{c}") for c in packed.columns]))

    leading = pairs(queries.withColumn("cutoff", F.lit(NO_CUTOFF))).mapInPandas(_leading_scores(k), "query_id long, score long")
    cutoffs = _first(leading, k, F.desc("score")).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    asked = queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").fillna({"cutoff": NO_CUTOFF})
    found = pairs(asked).mapInPandas(_sufficient_entries(k), "query_id long, vec_id long, score long")
    return _first(found, k, F.desc("score"), "vec_id").select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def quantized(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, each component x as the integer floor(64 * x).

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without an id; repeated rows count once.
    """
    usable = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return embeddings.where(usable).select("vec_id", cells.alias("v")).distinct()


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = saved(quantized(read_table(spark, table_dir, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
