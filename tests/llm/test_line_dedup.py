import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved
from riskframe.llm.line_dedup import drop_repeated_lines, is_long, sketch_keys, sketched, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, n):
    for _ in range(n):
        i, c = rng.randrange(len(text) + 1), rng.choice("xyé")
        text = rng.choice([text[:i] + c + text[i:], text[:i] + text[i + 1:], text[:i] + c + text[i + 1:]])
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_banded_distance_matches_the_full_table(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "a"), ("abc", ""), ("😀a", "a"), ("same", "same")]
    for _ in range(150):
        a = "".join(rng.choice("ab😀") for _ in range(rng.randint(0, 14)))
        pairs.append((a, edited(rng, a, rng.randint(0, 5))))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
    for r in got:
        assert r.near == (distance(r.a, r.b) <= edits), r


def expected(rows, edits, least=20):
    before, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            reach = edits if len(line) >= least else 0
            if not any(abs(len(line) - len(b)) <= reach and len(b) >= least * (reach > 0) and distance(line, b) <= reach for b in before):
                kept.append(line)
            before.append(line)
        out[doc_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("abcd ") for _ in range(rng.randint(18, 45))) for _ in range(12)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 1, 2, 3])) for _ in range(rng.randint(1, 6)))) for i in range(40)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), edits)
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows, edits)


def test_odd_rows(spark):
    line = "this line is long enough to count"
    rows = [(2, line + "\nshort\n\nshort", 1), (1, None, 2), (None, line, 3), (3, "", 4), (4, "short\n" + line + "!", 5),
            (5, "another quite long line", 6), (5, "another quite long line", 6), (6, "x" * 300_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (2, "short\n", 1), (1, None, 2), (None, line, 3), (3, "", 4), (4, "", 5),
        (5, "another quite long line", 6), (5, "another quite long line", 6), (6, "x" * 300_000, 7)]
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_long_lines_may_differ_by_a_tenth(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for n in (12, 19, 20, 31, 45, 90):
        line = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
        i, other = n // 2, [w[::-1] for w in line]
        variants = [line, line[:i] + ["other"] + line[i + 1:], line[:i] + line[i + 1:], line[:i] + ["added"] + line[i:],
                    [o if j % 12 == 11 else w for j, (w, o) in enumerate(zip(line, other))],
                    [o if j % 4 == 1 else w for j, (w, o) in enumerate(zip(line, other))]]
        for v in variants:
            text = " ".join(v)
            near = any(distance(text, b) * 10 <= max(len(text), len(b)) for _, b in rows)
            want[len(rows)] = "" if near else text
            rows.append((len(rows), text))
    assert [k % 6 for k, text in want.items() if text] == [0, 5] * 6
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_near_long_lines_of_a_corpus_meet(spark, sf001):
    text = spark.read.parquet(f"{sf001}/documents.parquet").select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    lines = (sketched(text.where(is_long(F.col("line")))).select("line", F.length("line").alias("n"), sketch_keys(F.col("sketch")).alias("keys"))
             .repartition(16).cache())
    some = lines.where("xxhash64(line) % 12 = 0").select(*[F.col(c).alias(f"other_{c}") for c in lines.columns])
    reach = F.floor(F.greatest("n", "other_n") / 10).cast("int")
    near = (lines.join(F.broadcast(some), F.expr("line != other_line and 10 * abs(n - other_n) <= greatest(n, other_n)"))
            .where(F.call_function("levenshtein", "line", "other_line", reach) >= 0))
    pairs, met = near.agg(F.count("*"), F.count_if(F.arrays_overlap("keys", "other_keys"))).first()
    assert pairs > 10 and met >= 0.9 * pairs


def test_intermediate_tables_take_less_than_half_the_room_of_the_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    saved(docs.limit(1))  # so that the shared folder is there
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def stored_bytes():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored_bytes()
    drop_repeated_lines(docs).count()
    assert stored_bytes() - before < 0.45 * docs.agg(F.sum(F.octet_length("text"))).first()[0]
