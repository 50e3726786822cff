import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm.sentencepiece_sampling import MODEL_FILE, decode, encode_documents, load_pieces, sample_pieces

TEXTS = ["Hello world", "", " ", "  two  spaces  ", "tabs\tand\nlines\r\n", "été 漢字 😀😀 ▁ ▁▁x", "x" * 5000, "\x00\x01<s></s><0x0A>", "a"]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def test_round_trip_also_by_the_library(pieces):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for seed in range(20):
        drawn = sample_pieces(TEXTS, np.arange(len(TEXTS)) + 100 * seed, pieces)
        assert [decode(x, pieces) for x in drawn.to_pylist()] == TEXTS
        assert model.decode(drawn[0].as_py()) == TEXTS[0]


def test_draws_follow_the_lattice_weights(pieces):
    def ways(rest):
        if not rest:
            return {(): 0.0}
        out = {}
        for n in range(1, len(rest) + 1):
            if rest[:n] in names:
                out |= {(names[rest[:n]], *w): pieces.weight[names[rest[:n]]] + p for w, p in ways(rest[n:]).items()}
        return out

    names = {s.decode(): i for i, s in enumerate(pieces.spelled) if s and i >= 259}
    known = ways(" there")
    total = sum(np.exp(w) for w in known.values())
    n = 20_000
    seen = Counter(tuple(x) for x in sample_pieces(["there"] * n, np.arange(n) * 7919, pieces).to_pylist())
    assert set(seen) <= set(known) and len(seen) > 3
    for way, weight in known.items():
        p = np.exp(weight) / total
        assert abs(seen[way] / n - p) < 5 * np.sqrt(p * (1 - p) / n) + 1e-4


def test_same_key_same_pieces_under_any_partitions(spark, pieces):
    rows = [(i, f"some words {i} " * 30, i) for i in range(50)] + [(None, None, 0), (7, "", 0), (7, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted(map(repr, encode_documents(docs, pieces).collect()))
    assert len(got) == len(rows) and got == sorted(map(repr, encode_documents(docs.repartition(9), pieces).collect()))
    assert encode_documents(docs, pieces).where("not restored").count() == 0
    assert encode_documents(docs.where("false"), pieces).count() == 0
