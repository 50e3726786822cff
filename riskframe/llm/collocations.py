"""Phrases whose words occur together far more often than apart, per language.

Texts are coded block by block with small local word numbers.  Words frequent
enough to be part of a phrase then get global ids, and each task counts its
n-grams of such words in counting quotient filters.  Filters are cut into
ranges, and those of one range are merged, which gives exact counts over the
whole corpus.  Everything after that works on the few frequent phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved, stored
from riskframe.llm.quotient_filter import Counts, counted, merged, ngrams, packed, unpacked

# Letters A-Z become small, tabs become spaces, and what ends a piece becomes a line feed.
PLAIN = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHARS_AT_ONCE = 3_000_000
WAITING = 5  # blocks' worth of texts that a task holds before it codes the largest
HELD = 1_500_000  # counters a task gathers before it hands on a filter
BLOCK = "lang string, kind string, codes binary, total long, words array<string>, counts array<long>"
BLOCK_SCHEMA = pa.schema([("lang", pa.string()), ("kind", pa.string()), ("codes", pa.binary()), ("total", pa.int64()),
                          ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
FILTER = "span long, entries long, runs binary, remainders binary, counts binary"
SPARSE = 33  # where Spark's increasing ids keep the partition


def coded_words(texts: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts as numbers from 1, with a 0 between pieces, and the words themselves."""
    data = np.frombuffer("\n".join(texts).encode().translate(PLAIN), np.uint8)
    gap = (data == 10) | (data == 32)
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(~gap & np.concatenate((gap[1:], [True]))) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~gap])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(np.diff(piece) > 0)))[:len(starts)]
    codes = np.zeros(place[-1] + 1 if len(place) else 0, np.uint32)
    codes[place] = words.indices.to_numpy() + 1
    return codes, words


def _block(lang: str, texts: list[str]) -> pa.RecordBatch:
    """Texts of one language as numbers, and the distinct words that the numbers stand for."""
    codes, words = coded_words(texts)
    counts = np.bincount(codes, minlength=len(words.dictionary) + 1)[1:]
    kind = np.min_scalar_type(len(counts)).str
    return pa.RecordBatch.from_pylist([{
        "lang": lang, "kind": kind, "codes": codes.astype(kind).tobytes(), "total": len(words),
        "words": words.dictionary.to_pylist(), "counts": counts.tolist()}], BLOCK_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the texts of each language into blocks; what is waiting never exceeds a few blocks."""
    waiting: dict[str, list[str]] = {}
    chars: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py()
            waiting.setdefault(lang, []).append(text)
            chars[lang] += len(text)
            while chars[lang] > CHARS_AT_ONCE or chars.total() > WAITING * CHARS_AT_ONCE:
                full = chars.most_common(1)[0][0]
                del chars[full]
                yield _block(full, waiting.pop(full))
    for lang, texts in waiting.items():
        yield _block(lang, texts)


def _filters(bits: int, leading: int):
    """Count each block's n-grams of frequent words and hand them on in filters, one per range."""
    rest = np.uint64(2 * bits - leading)

    def cut(counts: Counts) -> Iterator[pa.RecordBatch]:
        span = (counts.left >> rest).astype(np.int64)
        bounds = [0, *(np.flatnonzero(np.diff(span)) + 1).tolist(), len(span)]
        rows = [{"span": int(span[a]), **packed(counts.part(slice(a, b)), 2 * bits, leading)} for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_pylist(rows)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counts] = []
        for batch in batches:
            for row in range(len(batch)):
                codes = np.frombuffer(batch["codes"][row].as_py(), batch["kind"][row].as_py())
                ids = np.zeros(int(batch["size"][row].as_py()) + 1, np.int64)
                known = batch["ids"][row].values
                ids[known.field("place").to_numpy() + 1] = known.field("id").to_numpy()
                held.append(counted(ids[codes], bits))
                if sum(map(len, held)) > HELD:
                    held = [merged(held)]
                    if len(held[0]) > HELD // 2:
                        yield from cut(held.pop())
        if sum(map(len, held)):
            yield from cut(merged(held))

    return filters


def _merged_span(bits: int, leading: int, least: int):
    """Merge the filters of one range and return its n-grams that occur ``least`` times or more."""
    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counts] = []
        for batch in batches:
            for row in batch.to_pylist():
                held.append(unpacked(row, 2 * bits, leading, row["span"]))
                if sum(map(len, held)) > 2 * len(held[0]) + HELD // 4:
                    held = [merged(held)]
        total = merged(held)
        total = total.part(total.count >= least)
        grams = ngrams(total, bits)
        rows = [[i for i in g if i] for g in grams.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int64())), pa.array(total.count)], ["gram", "a"])

    return merge


def frequent_words(blocks: DataFrame, least: int) -> DataFrame:
    """``id`` (from 1), ``lang``, ``word`` and ``a`` of the words that occur ``least`` times or more."""
    each = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    found = each.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    found = saved(found.withColumn("id", F.monotonically_increasing_id()))
    # ids are dealt to the partitions in turn, which keeps them small
    part = F.shiftright("id", SPARSE)
    parts = (found.agg(F.max(part)).first()[0] or 0) + 1
    return found.withColumn("id", F.col("id").bitwiseAND((1 << SPARSE) - 1) * parts + part + 1)


def frequent_ngrams(blocks: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``gram`` (two to four word ids) and ``a`` of the n-grams that occur ``least`` times or more."""
    size = words.agg(F.max("id"), F.sum("a")).first()
    bits = max(int(size[0] or 1).bit_length(), 4)
    if bits > 32:
        raise ValueError("word ids must fit 32 bits")
    leading = min(max((3 * int(size[1] or 0) // HELD).bit_length(), 1), bits)
    local = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    known = local.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("ids"))  # the distinct words of one block
    ready = blocks.select("block", "kind", "codes", F.size("words").alias("size")).join(known, "block")
    return (ready.drop("block").mapInArrow(_filters(bits, leading), FILTER)
            .groupBy("span").applyInArrow(_merged_span(bits, leading, least), "gram array<long>, a long"))


def _scored(grams: DataFrame, words: DataFrame) -> DataFrame:
    """Every phrase with its lowest-scoring cut: ``l``, ``r`` and ``score``."""
    known = grams.unionByName(words.select(F.array("id").alias("gram"), "a"))
    first, rest = (known.select(F.col("gram").alias(f"{side}_gram"), F.col("a").alias(side)) for side in "lr")
    cuts = grams.select("gram", "a", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k")).select(
        "*", F.slice("gram", F.lit(1), F.col("k")).alias("l_gram"), F.expr("slice(gram, k + 1, size(gram))").alias("r_gram"))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    return cuts.join(first, "l_gram").join(rest, "r_gram").groupBy("gram", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("gram", "a", "cut.l", "cut.r", "cut.score")


def _inner_counts(grams: DataFrame) -> DataFrame:
    """For every n-gram inside a longer one, the count of the most frequent such."""
    inside = F.expr("""flatten(transform(sequence(2, size(gram) - 1),
        n -> transform(sequence(1, size(gram) - n + 1), i -> slice(gram, i, n))))""")
    return grams.where(F.size("gram") > 2).select(F.explode(inside).alias("gram"), "a").groupBy("gram").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, covered: int = 80) -> DataFrame:
    """The ``first`` strongest phrases of two to four words in every language.

    A phrase must occur ``least`` times.  Cutting it in two gives the counts
    ``l`` and ``r`` of its parts and a score of 2,000,000 * a / (l + r), rounded
    down; its lowest-scoring cut counts, the earlier of equal ones.  A phrase
    is left out if a longer one that holds it occurs at least ``covered``
    percent as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (occurrences), ``l``,
    ``r``, ``n`` (all words of the language) and ``score``; equal scores rank by
    ``a``, then by phrase in byte order.  Phrases don't cross punctuation or line
    ends.  A null language is ``und``; a null text is empty; repeated rows count
    again; other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCK).withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")
    words = frequent_words(blocks, least)
    grams = saved(frequent_ngrams(blocks, words, least))

    kept = _scored(grams, words).join(_inner_counts(grams), "gram", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")
    named = kept.join(words.select(F.col("id").alias("head"), "lang"), F.col("head") == F.col("gram")[0]).drop("head")
    by_lang = Window.partitionBy("lang")
    strongest = named.withColumn("rank", F.rank().over(by_lang.orderBy(F.desc("score"), F.desc("a")))).where(F.col("rank") <= first)
    spelled = strongest.select("gram", F.posexplode("gram").alias("place", "id")).join(words.select("id", "word"), "id").groupBy("gram").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w.word), " ").alias("phrase"))
    totals = blocks.groupBy("lang").agg(F.sum("total").alias("n"))
    order = by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return strongest.join(spelled, "gram").withColumn("rank", F.row_number().over(order).cast("long")).where(
        F.col("rank") <= first).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language over all documents."""
    return collocations(read_table(spark, table_dir, "documents"))
