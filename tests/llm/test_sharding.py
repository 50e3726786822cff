from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm.sharding import permute, shard


@pytest.mark.parametrize("count", [1, 2, 3, 10, 101, 1000, 1025])
def test_permutation_is_complete_and_stable(spark, count):
    numbers = spark.range(count).withColumn("number", F.col("id"))
    first = {r.id: r.number for r in permute(numbers, "number", count, 3).collect()}
    assert sorted(first.values()) == list(range(count))
    assert first == {r.id: r.number for r in permute(numbers.repartition(3), "number", count, 3).collect()}
    if count == 1000:
        assert first != {r.id: r.number for r in permute(numbers, "number", count, 4).collect()}
        assert abs(sum(first[i] for i in range(500)) / 500 - 499.5) < 60


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "text" * (i % 7), i) for i in range(500)] + [(None, None, 1), (3, "text" * 3, 3), (900, "é", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").withColumnRenamed("size", "number")
    got = shard(docs).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in got}
    assert sizes[None] == (1, 0) and sizes[900][0] == 3
    again = shard(docs.repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_empty_table(spark):
    assert shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0
