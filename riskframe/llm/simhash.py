"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so similar texts get fingerprints that differ in few bits.  Pairs
within a radius are found with structured bit masks: every bit position is
given a non-zero vector over GF(2) of ``radius + 1`` coordinates, and mask v
keeps the positions whose vector has an odd product with v.  Up to ``radius``
differing positions never span the whole space, so some mask drops all of
them: each pair within the radius shares a key in at least one table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved
from riskframe.llm.components import components

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a whole text; 0 for a text without words.

    ASCII letters count in lower case, words end at ASCII white space, and a
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks as signed 64-bit numbers."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_within(radius: int):
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            prints = np.sort(np.asarray(group, np.int64))
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
            label, before = np.arange(len(prints)), None
            while before is None or (label != before).any():
                before, label = label, np.where(near, label[None, :], len(prints)).min(1)
            out.append([{"a": int(prints[i]), "b": int(prints[j])} for i, j in enumerate(label) if i != j])
        return pd.Series(out)

    return links


def _midpoints(flips: int):
    @F.pandas_udf("array<long>")
    def midpoints(prints: pd.Series, varying: pd.Series) -> pd.Series:
        out = []
        for x, bits in zip(prints.to_numpy(np.int64), varying.to_numpy(np.int64).view(np.uint64)):
            ones = [np.uint64(1 << i) for i in range(64) if int(bits) >> i & 1]
            changes = [sum(c, np.uint64(0)) for n in range(flips + 1) for c in combinations(ones, n)]
            out.append((np.array(changes, np.uint64).view(np.int64) ^ x))
        return pd.Series(out)

    return midpoints


def fingerprint_links(prints: DataFrame, radius: int, group_limit: int = 512) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints in ``fp``; ``radius`` is even.  The
    links span the same components as the full list of pairs, without listing
    the pairs.  Fingerprints that share a masked key are handled by what an
    aggregate tells of their group:

    * the group differs in at most ``radius`` bits in all: link each to the
      smallest;
    * at most ``group_limit`` members: compare them with each other;
    * more: two fingerprints are within the radius exactly when some value is
      within half the radius of both, so link all that can reach one value by
      flipping bits that vary in the group.  The work is in proportion to the
      members, and no task holds the group.

    Both sides of every join grow with the fingerprints, so all are merge
    joins: a broadcast would have to fit into the driver's memory.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k"))
                                 for t, m in enumerate(covering_masks(radius))]))
    keys = prints.select("fp", tables.alias("x")).select("fp", "x.t", "x.k")
    varying = F.expr("bit_or(fp) ^ bit_and(fp)")
    groups = (keys.groupBy("t", "k").agg(F.count("*").alias("n"), F.min("fp").alias("low"), varying.alias("varying"))
              .where(f"n > 2 or n = 2 and bit_count(varying) <= {radius}"))
    members = saved(keys.join(groups.hint("merge"), ["t", "k"]))
    tight = F.expr(f"bit_count(varying) <= {radius}")
    near = members.where(tight).where("fp != low").select(F.col("fp").alias("a"), F.col("low").alias("b"))
    few = (members.where(~tight).where(F.col("n") <= group_limit).groupBy("t", "k").agg(F.collect_list("fp").alias("g"))
           .select(F.explode(_links_within(radius)("g")).alias("p")).select("p.a", "p.b"))
    many = (members.where(~tight).where(F.col("n") > group_limit)
            .select("fp", F.explode(_midpoints(radius // 2)("fp", "varying")).alias("z")))
    meets = many.groupBy("z").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b != top")
    met = many.join(meets.hint("merge"), "z").where("fp != b").select(F.col("fp").alias("a"), "b")
    return near.unionByName(few).unionByName(met)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text`` of every row and ignores other columns.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group.  Null and empty
    texts have fingerprint zero and are linked like any other; a group whose
    ``doc_id`` are all null has a null ``component_id``; repeated rows give
    repeated results; an empty table gives an empty result.
    """
    return _grouped(docs, shingle, radius).drop("text_hash")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             fingerprint_column(F.col("text"), shingle).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(prints.select("fp"), radius)).hint("merge")
    rooted = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named.hint("merge"), "root").select("fp", "component_id")
    return rows.join(groups.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, all columns kept.

    Rows that repeat both ``doc_id`` and ``text`` count as one document.  A
    document without ``doc_id`` stays only if none of its group has one.
    """
    kept = (_grouped(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id"), "text_hash").distinct())
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
