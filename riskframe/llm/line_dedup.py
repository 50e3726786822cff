"""Drop lines that repeat across a corpus, also with small edits.

Two lines within k edits keep at least one of k + 1 segments whole.  Each line
is therefore indexed by its length and its segments, and probes the segments
that a line of its own length or a little shorter could have, only at starts
that k edits allow.  Lines that meet, and that also agree outside one stretch,
are compared by a bit-parallel edit
distance that follows only the 2k + 1 diagonals within reach.

Long lines may differ by a tenth of their length, which no segment need outlast.
They meet by pairs of neighbouring words instead: the three pairs with the lowest
hashes stand for either half of a line, and lines that share two of one half and
one of the other are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import broadcast_if_small, let, read_table, saved, stored

STRETCHES = 16
# characters and words from which a line may differ by a tenth
LONG, LONG_WORDS = 60, 10
SKETCH = 3


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions or substitutions apart.

    State e is a bit set of the diagonals that can be reached with e edits,
    with diagonal 0 at bit ``edits``.  Each character of ``a`` moves all
    diagonals at once: a match keeps a bit, an edit passes it on to state e + 1.
    """
    band = (1 << 2 * edits + 1) - 1

    def insertions(states: list[Column]) -> list[Column]:
        for e in range(1, edits + 1):
            states[e] = states[e].bitwiseOR(F.shiftleft(states[e - 1], 1)).bitwiseAND(band)
        return states

    def chars(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))

    def step(b_chars: Column):
        def move(state: Column, x: Column) -> Column:
            at = state.at
            same = sum((F.when(F.get(b_chars, at + (d - edits)) == x.c, 1 << d).otherwise(0) for d in range(2 * edits + 1)), F.lit(0))
            old = [F.get(state.reached, e) for e in range(edits + 1)]
            new = [old[0].bitwiseAND(same)]
            for e in range(1, edits + 1):
                new.append(old[e].bitwiseAND(same).bitwiseOR(old[e - 1]).bitwiseOR(F.shiftright(old[e - 1], 1)))
            return let(F.array(*new), lambda n: F.struct((at + 1).alias("at"), F.array(
                *insertions([F.get(n, e) for e in range(edits + 1)])).alias("reached")))

        return move

    start = [1 << edits]
    for _ in range(edits):
        start.append(start[-1] << 1 | start[-1])
    zero = F.struct(F.lit(0).alias("at"), F.array(*[F.lit(s & band) for s in start]).alias("reached"))
    cells = F.transform(chars(a), lambda c: F.struct(c.alias("c")))
    last = let(chars(b), lambda bs: F.aggregate(cells, zero, step(bs), lambda s: F.get(s.reached, edits)))
    gap = F.length(b) - F.length(a)
    end = F.call_function("shiftleft", F.lit(1), gap + edits)
    return F.when(F.abs(gap) > edits, False).otherwise(last.bitwiseAND(end) != 0)


def segment_keys(line: Column, edits: int) -> tuple[Column, Column]:
    """Keys of a line's own segments, and of the further segments it probes, as arrays of hashes.

    A key covers the length of the indexed line, the segment's number and its
    characters.  Probes are made for lines of equal length and up to ``edits``
    shorter; a start is tried only if the edits left and right of the segment
    can add up to ``edits``.
    """
    def key(length: Column, i: int, shift: int) -> Column:
        size, longer = F.floor(length / (edits + 1)), length % (edits + 1)
        short = edits + 1 - longer  # the last segments take the characters left over
        start = i * size + F.greatest(F.lit(0), i - short) + shift + 1
        part = F.call_function("substring", line, start.cast("int"), (size + F.when(i >= short, 1).otherwise(0)).cast("int"))
        return F.xxhash64(length, F.lit(i), part)

    own = [key(F.length(line), i, 0) for i in range(edits + 1)]
    probed = [key(F.length(line) - gap, i, shift) for gap in range(edits + 1) for i in range(edits + 1)
              for shift in range(max(-i, gap - (edits - i)), min(i, gap + edits - i) + 1) if gap or shift]
    return F.array(*own), F.array(*probed)


def surrounding_keys(edits: int) -> Column:
    """Keys that tell apart lines which share a segment, over the columns ``line``, ``key`` and ``own``.

    All edits between two lines lie in some stretch of the line.  A key covers
    the shared segment and everything before and after one stretch, so only
    lines that differ nowhere else still meet, however many share the segment.
    """
    def around(gap: int) -> Column:
        length = F.length("line") - gap  # of the indexed line
        stretches = [(i, j) for i in range(STRETCHES) for j in range(i, STRETCHES if edits > 1 else i + 1)]
        return F.array(*[F.xxhash64(
            "key", length, F.lit(i), F.lit(j), F.call_function("left", F.col("line"), F.floor(length * i / STRETCHES).cast("int")),
            F.call_function("right", F.col("line"), (length - F.floor(length * (j + 1) / STRETCHES)).cast("int"))) for i, j in stretches])

    return F.when(F.col("own"), around(0)).otherwise(F.concat(*[around(gap) for gap in range(edits + 1)]))


def sketched(lines: DataFrame) -> DataFrame:
    """Add ``sketch``: for either half of a long ``line``, its :data:`SKETCH` word pairs with the lowest hashes.

    Other lines get nulls.
    """
    def pairs(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))

    middle = F.floor(F.size("pairs") / 2).cast("int")
    halves = F.slice("pairs", F.lit(1), middle), F.slice("pairs", middle + 1, F.size("pairs"))
    return (lines.withColumn("pairs", F.when(is_long(F.col("line")), let(F.split("line", " "), pairs)))
            .withColumn("sketch", F.when(F.col("pairs").isNotNull(), F.concat(*[F.slice(F.sort_array(half), 1, SKETCH) for half in halves])))
            .drop("pairs"))


def sketch_keys(sketch: Column) -> Column:
    """Keys of a sketch, as an array of hashes.

    A key holds two word pairs of one half and one of the other, so lines that
    only have a passage or a few common phrases in common seldom meet, while
    one changed word never keeps two lines apart.
    """
    def low(half: int, i: int) -> Column:
        return F.get(sketch, half * SKETCH + i)

    return F.array(*[F.xxhash64(F.lit(two), low(two, i), low(two, j), low(1 - two, k))
                     for two in (0, 1) for i, j in combinations(range(SKETCH), 2) for k in range(SKETCH)])


def is_long(line: Column) -> Column:
    return (F.length(line) >= LONG) & (F.substring_index(line, " ", LONG_WORDS - 1) != line)


def word_symbols(words: Column) -> Column:
    """A string with one character for each word, so that its edit distance counts words."""
    code = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC000)) + 0x1000))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def reworded(a: Column, b: Column) -> Column:
    """Whether two long lines differ in at most a third of their words and a tenth of their characters.

    The order of words is compared first.  Characters then only need comparing
    in the words that one line has and the other lacks.
    """
    def within(x: Column, y: Column, reach: Column) -> Column:
        return F.call_function("levenshtein", x, y, F.floor(reach).cast("int")) >= 0

    def own(words: Column, others: Column) -> Column:
        return let(F.array_except(words, others), lambda new: F.array_join(F.filter(words, lambda w: F.array_contains(new, w)), " "))

    return let(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")),
               lambda w: F.when(within(word_symbols(w.a), word_symbols(w.b), F.greatest(F.size(w.a), F.size(w.b)) / 3),
                                within(own(w.a, w.b), own(w.b, w.a), F.greatest(F.length(a), F.length(b)) / 10)).otherwise(False))


def _texts(met: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``id``, first place ``at`` and text ``line`` of the lines whose ids are in ``met``."""
    wanted = lines.join(broadcast_if_small(saved(met.select("id").distinct())), "id").select("id", "at")
    # all wanted lines of a document are read off together, so that its text is split only once
    places = saved(wanted.groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct("id", "at")).alias("places"))
                   .select(F.struct("doc_id", "text_hash").alias("k"), "places"))
    same = docs["doc_id"].eqNullSafe(F.col("k.doc_id")) & (F.xxhash64(docs["text"]) == F.col("k.text_hash"))
    read = let(F.split("text", "\n"), lambda rows: F.transform("places", lambda p: F.struct(p.id.alias("id"), p["at"].alias("at"), F.get(rows, p["at"].pos).alias("line"))))
    return stored(docs.join(broadcast_if_small(places), same).select(F.inline(read)).dropDuplicates(["id"]), "line-texts")


def _sketch_sharers(lines: DataFrame) -> DataFrame:
    """``id`` and ``key`` of the long lines that share a key with another line."""
    keys = lines.where("sketch is not null").select("id", F.explode(sketch_keys(F.col("sketch"))).alias("key")).repartition("key")  # dealt out once for both uses
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key")
    return saved(keys.join(shared.hint("shuffle_hash"), "key").select("id", "key"))


def _reworded(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Ids of the long lines that have an earlier line within a tenth of the longer one's length.

    Lines that share a key are ranked by place.  Each is compared with the
    earliest line that leads one of its keys, which settles most copies.  The
    others meet the first line of each key, then the next two, the next four
    and so on, until an earlier line is found near, so many copies of one line
    do not meet in pairs.
    """
    rank = F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    ranked = saved(met.join(texts.select("id", "at", F.length("line").alias("size")), "id").select("id", "key", "at", "size", rank.alias("rank")))
    left, right = (texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")

    def met_earlier(rest: DataFrame, first: int, last: int) -> DataFrame:
        """Lines ``b`` beside the earlier lines ``a`` of about their length that have these ranks in one of their keys."""
        earlier = (ranked.where(F.col("rank").between(first, last))
                   .select("key", F.struct("at", F.col("id").alias("a")).alias("a"), F.col("size").alias("size_a"), F.col("rank").alias("rank_a")))
        return (rest.join(earlier, "key").where("rank_a < rank and id != a.a and 10 * abs(size - size_a) <= greatest(size, size_a)")
                .select("a", F.col("id").alias("b")))

    def near(pairs: DataFrame) -> DataFrame:
        return saved(left.join(broadcast_if_small(saved(pairs)), "a").join(right, "b").where(reworded(F.col("line_a"), F.col("line_b")))
                     .select(F.col("b").alias("id")).distinct())

    def without(rest: DataFrame, done: DataFrame) -> DataFrame:
        return saved(rest.join(broadcast_if_small(done), "id", "left_anti"))

    rest = ranked.where("rank > 1")
    found = near(met_earlier(rest, 1, 1).groupBy("b").agg(F.min("a").alias("a")).select("a.a", "b"))
    rest, first = without(rest, found), 1
    while not rest.isEmpty():
        more = near(met_earlier(rest, first, 2 * first - 1).select("a.a", "b").distinct())
        first *= 2
        found, rest = found.union(more), without(rest.where(F.col("rank") > first), more)
    return found


def _similar(lines: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """Ids of the lines that have an earlier line within ``edits`` edits, or within a tenth if long.

    ``lines`` has one row per distinct line: ``id``, its first place ``at`` and
    the arrays ``own`` and ``probed``, or ``sketch`` if it is long.
    """
    keys = (lines.select("id", F.lit(True).alias("own"), F.explode("own").alias("key"))
            .unionByName(lines.select("id", F.lit(False).alias("own"), F.explode("probed").alias("key"))))
    shared = (keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("own").alias("indexed"))
              .where("low != high and indexed").select("key"))
    met = saved(keys.join(broadcast_if_small(saved(shared)), "key"))
    sharers = _sketch_sharers(lines)
    texts = _texts(met.select("id").union(sharers.select("id")), lines, docs)
    fine = stored(met.join(texts, "id").select("id", "own", F.explode(surrounding_keys(edits)).alias("key")), "surroundings")
    indexed = fine.where("own").select("key", F.col("id").alias("b"))
    pairs = (fine.join(indexed, "key").where("id != b")
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    left, right = (texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]) for side in "ab")
    near = (pairs.join(left, F.col("a") == F.col("id_a")).join(right, F.col("b") == F.col("id_b"))
            .where(within_edits(F.col("line_a"), F.col("line_b"), edits))
            .select(F.when(F.col("at_a") < F.col("at_b"), F.col("b")).otherwise(F.col("a")).alias("id")))
    return near.union(_reworded(sharers, texts)).distinct()


def _blank(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r")) == ""


def drop_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Keep each line only where it occurs first in the corpus.

    A line goes if an equal line, or one within ``edits`` edits, occurs
    earlier, by ``doc_id`` and then by position.  From :data:`LONG` characters
    and :data:`LONG_WORDS` words on, a tenth of the length may differ, in up to a
    third of the words; of fewer than ``min_chars`` characters, nothing may.  Blank lines stay.  Returns
    every input row with all its columns, ``text`` shortened; a text may become
    empty, and a null text stays null.  Rows equal in ``doc_id`` and ``text``
    count as one document and are shortened alike; a null ``doc_id`` comes
    first.
    """
    source = docs.select("doc_id", "text")
    line, text_hash = F.col("line"), F.xxhash64("text").alias("text_hash")
    own, probed = segment_keys(line, edits)
    segmented = (F.length(line) >= min_chars) & ~is_long(line)
    found = (sketched(source.select("doc_id", text_hash, F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(~_blank(line)))
             .select(F.xxhash64(line).alias("id"), F.hash(line).alias("check"), F.struct("doc_id", "text_hash", "pos").alias("at"),
                     F.when(segmented, own).alias("own"), F.when(segmented, probed).alias("probed"), "sketch"))
    # the keys follow from the line, so any copy's will do; Parquet packs them closer than a checkpoint
    lines = stored(found.groupBy("id", "check").agg(F.min("at").alias("at"), F.first("own").alias("own"), F.first("probed").alias("probed"),
                                                  F.first("sketch").alias("sketch")), "lines")
    similar = saved(_similar(lines, source, edits))
    kept = (lines.join(broadcast_if_small(similar), "id", "left_anti").groupBy("at.doc_id", "at.text_hash")
            .agg(F.collect_list("at.pos").alias("kept")).select(F.struct("doc_id", "text_hash").alias("k"), "kept"))
    whole = docs.select(F.struct("*").alias("row"))
    joined = whole.join(kept.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("k.doc_id"))
                        & (F.xxhash64("row.text") == F.col("k.text_hash")), "left")

    def shortened(rows: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: _blank(F.get(rows, i)))
        places = F.sort_array(F.concat(blank, F.coalesce("kept", F.array().cast("array<int>"))))
        return F.array_join(F.transform(places, lambda i: F.get(rows, i)), "\n")

    text = let(F.split("row.text", "\n"), shortened)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def deduplicated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the lines that occurred earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, table_dir, "documents")).select("doc_id", "text")
