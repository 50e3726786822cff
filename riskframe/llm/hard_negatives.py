"""Hard negatives for contrastive training, by threshold joins over an inverted index.

For each anchor, the positives are its best matches of the same label, and the
hard negatives the best matches of other labels that score almost as high as a
positive.  Both are windows of scores to fill from the top.  A join looks only
for entries above a threshold: the index leaves out the last dimensions of a
vector, whose norm is too small to reach the threshold alone, adds up partial
scores over the rest, drops every pair that the remaining norms cannot lift to
the threshold, and finishes the others exactly.  Anchors whose windows are not
full by then come again with lower thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved

SLICE = 8  # dimensions whose partial scores are added at once
ROWS = 4096  # candidates in a block
ANCHORS = 256  # anchors in a block
BLOCKS = 8  # blocks that one task packs
CANDIDATES = "width int, ids binary, labels binary, cells binary"
HITS = "anchor_id long, window int, other_id long, score long"


def _matrix(lists: pd.Series) -> np.ndarray:
    """Integer vectors as rows of one width, filled up with zeros."""
    out = np.zeros((len(lists), max(map(len, lists))), np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def _packed(rows: int, windows: bool):
    """Pack vectors into blocks of ``rows``, with their windows' bounds if they are anchors."""
    def block(part: pd.DataFrame) -> pd.DataFrame:
        cells = _matrix(part["v"])
        out = {"width": [cells.shape[1]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
               "labels": [part["label"].to_numpy(np.int64).tobytes()], "cells": [cells.tobytes()]}
        if windows:
            out |= {name: [np.stack(part[name]).astype(np.int64).tobytes()] for name in ("low", "high", "floor")}
        return pd.DataFrame(out)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= rows:
                yield block(held.iloc[:rows])
                held = held.iloc[rows:]
        if len(held):
            yield block(held)

    return pack


def _norms(cells: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every slice on; the last column is zero."""
    squares = np.add.reduceat(cells.astype(float) ** 2, np.arange(0, cells.shape[1], SLICE), axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate((rest, np.zeros((len(cells), 1))), axis=1)) * (1 + 1e-9)


def pairs_above(anchors: np.ndarray, others: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``anchors`` and ``others`` whose inner product reaches the anchor's floor, and the products.

    Partial products are taken in the fastest number type that holds them exactly.
    """
    width = min(anchors.shape[1], others.shape[1])
    if not width:
        rows, cols = np.nonzero(np.broadcast_to(floors[:, None] <= 0, (len(anchors), len(others))))
        return rows, cols, np.zeros(len(rows), np.int64)
    most = float(np.abs(anchors).max()) * float(np.abs(others).max()) * width
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    a, x = anchors[:, :width].astype(kind), others[:, :width].astype(kind)
    a_rest, x_rest = _norms(a), _norms(x)
    # a vector is indexed up to the slice from which on its norm cannot reach any anchor's floor
    least = (floors / np.maximum(a_rest[:, 0], 1e-300)).min()
    indexed = (x_rest[:, :-1] >= least).sum(axis=1) if least > 0 else np.full(len(x), x_rest.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    x, x_rest, indexed = x[order], x_rest[order], indexed[order]
    partial = np.zeros((len(a), int((indexed > 0).sum())), kind)
    for s in range(indexed.max(initial=0)):
        listed, dims = int((indexed > s).sum()), slice(s * SLICE, (s + 1) * SLICE)
        partial[:, :listed] += a[:, dims] @ x[:listed, dims].T
    rest = np.zeros_like(partial, np.float64 if kind is np.int64 else kind)
    slack = 1 + 4 * np.finfo(rest.dtype).eps * most  # what adding up the bound can lose
    for s in np.unique(indexed[:partial.shape[1]]):
        cols = np.flatnonzero(indexed[:partial.shape[1]] == s)
        rest[:, cols] = np.outer(a_rest[:, s], x_rest[cols, s]) * (1 + 1e-6) + slack
    rows, cols = np.nonzero(partial + rest >= floors[:, None])
    scores = partial[rows, cols].astype(np.int64)
    for s in np.unique(indexed[cols]):
        if s * SLICE < width:
            open_ = np.flatnonzero(indexed[cols] == s)
            tail = slice(s * SLICE, width)
            scores[open_] += np.einsum("ij,ij->i", a[rows[open_], tail], x[cols[open_], tail]).astype(np.int64)
    reach = scores >= floors[rows]
    return rows[reach], order[cols[reach]], scores[reach]


def _first(entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` entries of each anchor's windows, by score and then by id."""
    ranked = entries.sort_values(["anchor_id", "window", "score", "other_id"], ascending=[True, True, False, True], kind="stable")
    return ranked[ranked.groupby(["anchor_id", "window"]).cumcount() < k]


def _hits(k: int, same: bool):
    """Fill the windows of each anchor block from the candidate blocks of a task."""
    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[bytes, pd.DataFrame] = {}
        for batch in batches:
            for pair in batch.itertuples():
                a_ids, ids, a_labels, labels = (np.frombuffer(b, np.int64) for b in (pair.a_ids, pair.ids, pair.a_labels, pair.labels))
                low, high = (np.frombuffer(b, np.int64).reshape(len(a_ids), -1) for b in (pair.a_low, pair.a_high))
                anchors = np.frombuffer(pair.a_cells, np.int64).reshape(len(a_ids), pair.a_width)
                others = np.frombuffer(pair.cells, np.int64).reshape(len(ids), pair.width)
                rows, cols, scores = pairs_above(anchors, others, np.frombuffer(pair.a_floor, np.int64))
                fits = ((a_labels[rows] == labels[cols]) == same) & (a_ids[rows] != ids[cols])
                rows, cols, scores = rows[fits], cols[fits], scores[fits]
                found = [best.get(pair.a_ids)]
                for w in range(low.shape[1]):
                    inside = np.flatnonzero((low[rows, w] <= scores) & (scores <= high[rows, w]))
                    found.append(pd.DataFrame({"anchor_id": a_ids[rows[inside]], "window": np.int32(w),
                                               "other_id": ids[cols[inside]], "score": scores[inside]}))
                best[pair.a_ids] = _first(pd.concat([f for f in found if f is not None]), k)
        yield from best.values()

    return hits


def fill_windows(candidates: DataFrame, anchors: DataFrame, k: int, same: bool, steps: list[float]) -> DataFrame:
    """The first ``k`` candidates in every score window of every anchor.

    ``candidates`` are blocks from :func:`candidate_blocks`.  ``anchors`` has
    ``vec_id``, ``label``, ``v`` and the arrays ``low`` and ``high``, one entry
    per window.  ``same`` asks for candidates of the anchor's label, otherwise
    for those of others.  Each of ``steps`` lowers the thresholds to that share
    of the way from the windows' upper to their lower ends; the last must be 1.
    Returns ``anchor_id``, ``window``, ``other_id``, ``score`` and ``rank``.
    """
    done, left = [], anchors
    for step in steps:
        reach = f"cast(ceil(high[i] - {step} * (cast(high[i] as double) - low[i])) as long)"
        floor = F.expr("array_min(low)") if step == 1 else F.expr(f"array_min(transform(sequence(0, size(low) - 1), i -> greatest(low[i], {reach})))")
        asked = saved(left.withColumn("floor", floor).select("vec_id", "label", "v", "low", "high", "floor"))
        packed = asked.coalesce(_tasks(asked, ANCHORS)).mapInPandas(
            _packed(ANCHORS, True), f"{CANDIDATES}, low binary, high binary, floor binary")
        pairs = candidates.crossJoin(packed.select(*[F.col(c).alias(f"a_{c}") for c in packed.columns]))
        place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id"))
        found = saved(pairs.mapInPandas(_hits(k, same), HITS).withColumn("rank", place).where(F.col("rank") <= k))
        if step == 1:
            return reduce(DataFrame.unionByName, [*done, found])
        # an anchor is done when all its windows are full; below the threshold nothing can rank before
        full = found.where(F.col("rank") == k).groupBy("anchor_id").agg(F.count("*").alias("full"))
        state = left.join(full, F.col("vec_id") == F.col("anchor_id"), "left")
        ready = F.coalesce("full", F.lit(0)) == F.size("low")
        done.append(found.join(state.where(ready).select("anchor_id"), "anchor_id", "left_semi"))
        left = saved(state.where(~ready).drop("anchor_id", "full"))
    raise ValueError("the last step must be 1")


def _tasks(rows: DataFrame, block: int) -> int:
    """So many tasks that each can pack full blocks."""
    return max(1, -(-rows.count() // (block * BLOCKS)))


def candidate_blocks(vectors: DataFrame) -> DataFrame:
    return saved(vectors.coalesce(_tasks(vectors, ROWS)).mapInPandas(_packed(ROWS, False), CANDIDATES))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and positive, the ``negatives`` hardest rows of other labels.

    Both tables have ``vec_id``, ``label`` and ``v``, an integer array, one row
    per id; missing trailing components count as zero.  An anchor's positives are its
    ``positives`` best other rows of the same label.  A negative scores at most
    as high as the positive and at least ``share`` percent of it, so a positive
    below zero has none.  Scores are inner products; equal ones rank by
    smaller id.  An empty table gives an empty result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = F.lit(vectors.agg(F.max(norm)).first()[0] or 0.0)
    blocks = candidate_blocks(vectors)
    bound = (F.ceil(norm * longest * (1 + 1e-9)) + 1).cast("long")
    open_ended = anchors.withColumns({"low": F.array(-bound), "high": F.array(bound)})
    best = fill_windows(blocks, open_ended, positives, True, [0.35, 0.5, 1]).select(
        "anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = saved(best.where("positive_score >= 0"))

    ends = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("ends"))
    # windows are numbered by the positives' places; missing ones hold no score
    no_low, no_high = (F.array_repeat(F.lit(x).cast("long"), positives) for x in (1 << 62, -1))
    low = F.expr(f"transform(ends, e -> (cast(e.positive_score as decimal(20, 0)) * {share} + 99) div 100)")
    high = F.expr("transform(ends, e -> e.positive_score)")
    windows = anchors.join(ends, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "v", F.slice(F.concat(low, no_low), 1, positives).alias("low"),
        F.slice(F.concat(high, no_high), 1, positives).alias("high"))
    hard = fill_windows(blocks, windows, negatives, False, [0.5, 1])
    return hard.join(best.withColumn("window", F.col("place") - 1), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def labelled_vectors(embeddings: DataFrame, label: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``v``, each component x as the integer floor(256 * x).

    Rows without an id or label are left out, as are vectors that are null or
    hold a null or non-finite component.  Of rows that share an id, the first by
    label and vector counts.
    """
    usable = "vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = embeddings.withColumn("label", F.expr(label)).where(usable).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), cells.alias("v")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def mined_negatives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the labels moved on by one as label noise."""
    noisy = "case when vec_id % 7 = 0 then (label + 1) % 10 else label end"
    vectors = saved(labelled_vectors(read_table(spark, table_dir, "embeddings"), noisy))
    return mine(vectors, vectors.where("vec_id % 100 = 0"))
