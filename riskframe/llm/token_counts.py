"""Token counts of texts under a byte-pair vocabulary, without encoding them.

A word starts as one symbol per byte.  Its neighbouring pairs wait in a heap by
merge rank; the lowest is merged again and again, in a linked list of symbols,
until no known pair is left.  The tokens are then the initial symbols minus the
merges, so only numbers are kept and no token ids are written.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import ascii_letters

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.common import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SPACES = re.compile(r"[ \n]+")
NONE = -1  # the rank of a pair that does not merge
CACHED = 1_000_000  # words whose counts a worker remembers before it starts anew


def load_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; the default is the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class TokenCounter:
    """Counts tokens with the merges of a byte-level vocabulary whose words hold no white space.

    Texts therefore fall apart at spaces, and the count of a word seen before
    is looked up.  Special tokens inside a text count one each.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if any(t["normalized"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens must be found in the text as it stands")
        library = Tokenizer.from_str(vocabulary)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [word for word, _ in self.split("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary's words must not hold white space")
        # then a word of ASCII letters needs no call of the library
        self.plain = [p for p, _ in self.split(self.normalize(ascii_letters))] == [ascii_letters.lower()]
        self.suffix = model["end_of_word_suffix"] or ""
        self.symbols, self.size = model["vocab"], len(model["vocab"])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        ranked = [(self.symbols[a] * self.size + self.symbols[b], self.symbols[a + b]) for a, b in pairs]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(ranked)}
        self.made = [symbol for _, symbol in ranked]
        special = sorted((re.escape(t["content"]) for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(special)) if special else None
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Tokens of one piece: its symbols minus the merges that apply."""
        known, size, rank_of, made = self.symbols, self.size, self.ranks.get, self.made
        symbols = [known[c] for c in piece[:-1]]
        symbols.append(known[piece[-1] + self.suffix])
        count = left = len(symbols)
        ranks = [rank_of(a * size + b, NONE) for a, b in pairwise(symbols)]  # of the pair that starts at a symbol
        # an entry is a pair's rank and place in one number, so equal ranks merge from the left
        heap = [rank * count + i for i, rank in enumerate(ranks) if rank != NONE]
        if not heap:
            return count
        heapify(heap)
        ranks.append(NONE)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while heap:
            entry = heappop(heap)
            i = entry % count
            rank = ranks[i]
            if rank * count + i != entry:
                continue  # the pair has changed since it was queued
            j = after[i]
            symbols[i] = symbol = made[rank]
            left -= 1
            ranks[i] = ranks[j] = NONE
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                rank = rank_of(symbol * size + symbols[k], NONE)
                if rank != NONE:
                    ranks[i] = rank
                    heappush(heap, rank * count + i)
            h = before[i]
            if h >= 0:
                ranks[h] = rank = rank_of(symbols[h] * size + symbol, NONE)
                if rank != NONE:
                    heappush(heap, rank * count + h)
        return left

    def _word(self, word: str) -> int:
        total = 0
        plain = self.plain and word.isascii() and word.isalpha()
        for piece in [word.lower()] if plain else [p for p, _ in self.split(self.normalize(word))]:
            count = self.pieces.get(piece)
            if count is None:
                count = self.pieces[piece] = self.merged(piece)
            total += count
        self.words[word] = total
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null text."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        known, total = self.words, len(parts) - 1
        for part in parts:
            for word in SPACES.split(part):
                if word:
                    count = known.get(word)
                    total += self._word(word) if count is None else count
        for seen in (self.words, self.pieces):
            if len(seen) > CACHED:
                seen.clear()
        return total


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """The counter of a Python worker, which keeps what it has learnt from task to task."""
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of a text column under a vocabulary as :func:`load_vocabulary` returns it."""
    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counts(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes ``limit`` tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``.  A null or empty text has none of either.  Repeated rows
    give repeated results; other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def measured_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, table_dir, "documents"), load_vocabulary())
