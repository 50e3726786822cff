"""All credentials below are made up for the tests."""

import math
import random
import string
from collections import Counter
from hashlib import sha256

from riskframe.llm.secrets import find_secrets, random_stretches, scan, scanned_documents


def test_known_forms():
    text = 'é Password: "abcdefghijkl" token=short AKIA0123456789ABCD x 0123456789abcdef0 API_KEY = zzzzzzzzzzzz'
    spans = [(k, text[a:b]) for k, a, b in find_secrets(text) if k != "entropy"]
    assert spans == [("assign", 'Password: "abcdefghijkl'), ("access", "AKIA0123456789ABCD"), ("hex", "0123456789abcdef0"),
                     ("assign", "API_KEY = zzzzzzzzzzzz")]
    assert find_secrets("paſſword=abcdefghijklm") == []
    assert [k for k, *_ in find_secrets("token=" + "a" * 16)] == ["assign", "hex"]


def test_incremental_entropy_equals_direct_entropy():
    rng = random.Random(2)
    for _ in range(50):
        text = "".join(rng.choice("aaab01XYZ" + string.ascii_letters) for _ in range(rng.randint(20, 80)))
        high = [i for i in range(len(text) - 19)
                if -sum(c / 20 * math.log2(c / 20) for c in Counter(text[i:i + 20]).values()) >= 3.9 - 1e-10]
        covered = {j for i in high for j in range(i, i + 20)}
        assert covered == {j for a, b in random_stretches(text, 20, 3.9) for j in range(a, b)}


def test_random_strings_are_found_and_known_ones_let_through():
    secret = "q7Zk9TmXw2LpR8vYc4Nd1HsB6f"
    assert [(k, a, b) for k, a, b in find_secrets(f"see {secret} there")] == [("entropy", 4, 4 + len(secret))]
    for harmless in ("123e4567-e89b-42d3-a456-426614174000".upper(), "2024-05-06T07-08-09-some_File_Name",
                     "sha256-" + secret, "thisisjustaverylongwordwithoutend", "1" * 40, "-" * 40, "aaaaaaaaaa1111111111aaaa"[:10] * 3):
        assert [k for k, *_ in find_secrets(harmless) if k == "entropy"] == []


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, 0), (2, "", 0), (None, "token: 'abc.def/ghi+jkl'", 0), (3, "x " * 200_000 + "AKIA" + "Z" * 14, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = {r.doc_id: [tuple(s) for s in r.found] for r in scan(docs).collect()}
    assert got == {1: [], 2: [], None: [("assign", 0, 23)], 3: [("access", 400_000, 400_018)]}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in scanned_documents(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256 == sha256(b"").hexdigest() and rows[1].spans == ""
    assert rows[3].base_sha256 == sha256(b"access:400000:400018").hexdigest() and rows[3].n_access == 1
    assert scan(docs.where("false")).count() == 0
