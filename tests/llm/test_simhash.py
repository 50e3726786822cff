import random

import numpy as np
import pytest

from riskframe.llm.simhash import (covering_masks, fingerprint, fingerprint_links, keep_one_per_group, near_duplicates)
from riskframe.llm import common, simhash
from riskframe.llm import components as graph
from riskframe.llm.components import components


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def brute_components(prints, radius):
    prints = np.array(sorted(prints), np.int64)
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= radius
    label = np.arange(len(prints))
    while True:
        after = np.where(near, label[None], len(prints)).min(1)
        if (after == label).all():
            return {int(p): int(prints[i]) for p, i in zip(prints, label)}
        label = after


def test_every_pair_within_the_radius_shares_a_masked_key():
    rng, masks = random.Random(1), covering_masks(4)
    assert len(masks) == 31
    for _ in range(3000):
        flips = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(signed(flips) & m == 0 for m in masks)


@pytest.mark.parametrize("group_limit", [4, 512])
def test_links_connect_what_brute_force_connects(spark, group_limit):
    rng = random.Random(7)
    prints = {signed(rng.getrandbits(64)) for _ in range(60)}
    for centre in [rng.getrandbits(64) for _ in range(6)]:
        loose = rng.sample(range(64), 12)
        prints |= {signed(centre ^ sum(1 << b for b in loose if rng.random() < 0.4)) for _ in range(40)}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, group_limit)
    roots = {r.node: r.root for r in components(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == brute_components(prints, 4)


def test_long_chains_reach_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_fingerprint_of_odd_texts():
    assert fingerprint(None, 4) == fingerprint("", 4) == fingerprint(" \n\t", 4) == 0
    assert fingerprint("One  TWO\nthree", 4) == fingerprint("one two three", 4) != 0
    assert fingerprint("É a", 4) != fingerprint("é a", 4)
    assert fingerprint("a b c d " * 50_000, 4) != 0


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text + " end", "x"), (3, text + " end", "x"), (None, text, "x"), (9, None, "x"),
            (8, "", None), (None, "alone in the world", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").withColumnRenamed("fp", "component_id")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (None, 3), (9, 8), (8, 8), (None, None)], key=str)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 8, None]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_join_brings_a_growing_table_to_the_driver(spark, monkeypatch):
    steps = []

    def saved(df):
        steps.append(df)
        return common.saved(df)

    monkeypatch.setattr(simhash, "saved", saved)
    monkeypatch.setattr(graph, "saved", saved)
    rows = [(i, " ".join(f"word{j}" for j in range(i % 7, 300))) for i in range(40)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 0 < len(kept.collect()) < 40
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*steps, kept)]
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
