"""Token counts against the library that the vocabulary file belongs to."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.token_counts import VOCABULARY_FILE, TokenCounter, count_tokens, load_vocabulary

PARTS = [" ", "\n", "\t", "\u3000", "\x85", "e\u0301", "\u0301", "\u0130", "\u03a3", "\u03c2", "\u6f22\u5b57", "\U0001f600", "<|endoftext|>",
         "<|ENDOFTEXT|>", "<|start", "oftext|>", "'s", "'LL", "the", "Ing", "1", "\u00bd", "...", "\x00", "\ufb01"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(load_vocabulary())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6))).map("".join))
def test_counts_what_the_library_emits(counter, library, text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_long_word_without_spaces(counter, library):
    text = "interna" * 30_000 + "\u6f22" * 5_000
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_every_document_is_measured(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 2048), (-4, "word " * 2049), (-4, "word " * 2049)], docs.schema)
    got = count_tokens(docs.union(odd).selectExpr("*", "1 as n_tokens", "'x' as n_bytes"), load_vocabulary()).collect()
    want = [(i, len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 2048)
            for i, t in ((r.doc_id, r.text or "") for r in docs.union(odd).collect())]
    assert sorted(map(tuple, got)) == sorted(want)
    assert count_tokens(docs.where("false"), load_vocabulary()).count() == 0
