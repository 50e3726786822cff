"""Find credentials in texts by known forms and by sliding-window entropy."""

from __future__ import annotations

import re
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# character class -> its characters and the entropy in bits from which a window looks random
CLASSES = {
    "hex": (re.compile(r"[0-9A-Fa-f]{20,}"), 3.0),
    "base64": (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9),
}
# strings that look random but are no secrets
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"\d{4}-\d\d-\d\d[T_-].*"),  # timestamps and dated file names
    re.compile(r"[\d_=+/-]+"),  # numbers and rules
    re.compile(r"(sha\d+|md5)[-=_].*", re.I),  # checksums
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "entropy")


def random_stretches(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """Stretches covered by windows whose character entropy is at least ``least`` bits.

    The entropy of a window of n characters is log n minus the sum of
    c log c over its character counts c, divided by n; moving on by one
    character changes two of the counts.
    """
    part = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    most = window * (log2(window) - least) + 1e-9
    counts: dict[str, int] = {}
    total, out = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += part[n + 1] - part[n]
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += part[n - 1] - part[n]
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], i + 1)
            else:
                out.append((start, i + 1))
    return out


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Secrets of a whole text as (kind, start, end) in code points, by start and then kind.

    Known forms are assignments of a value of 12 or more characters to a name
    such as ``password``, access keys of 18 or more characters, and lower-case
    hex runs of 16 or more.  Kind ``entropy`` adds stretches of long unbroken
    strings with both letters and digits that look random, unless an allow-list
    pattern knows the string or a known form already covers the stretch.
    """
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        string = m[0]
        if not re.search(r"\d", string) or not re.search("[A-Za-z]", string) or any(a.fullmatch(string) for a in ALLOWED):
            continue
        seen: list[tuple[int, int]] = []
        for chars, least in CLASSES.values():
            for run in chars.finditer(string):
                seen += [(m.start() + run.start() + a, m.start() + run.start() + b)
                         for a, b in random_stretches(run[0], WINDOW, least)]
        end = -1
        for a, b in sorted(seen):
            if b > end and not any(s <= a and b <= e for _, s, e in known):
                found.append(("entropy", max(a, end), b))
                end = b
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts])

    return spans(text)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``found``, an array of kind, start and end.

    A null text holds none.  Repeated rows give repeated results; other
    columns are ignored; an empty table gives an empty result.
    """
    return docs.select("doc_id", secret_spans(F.col("text")).alias("found"))


def scanned_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s.kind != "entropy")
    return scan(read_table(spark, table_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_digest(known), 256).alias("base_sha256"),
        _digest(F.col("found")).alias("spans"), count("entropy"))
