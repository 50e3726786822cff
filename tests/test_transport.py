"""Transport files: hand-made bytes, a second reader, and what the job writes."""

import datetime
import io
import struct

import pandas as pd
import pytest

from riskframe.plans import transport
from riskframe.sources.transport import observations, with_layout, with_missing_columns


def record(text, rest=""):
    return (text.ljust(48 if rest else 80) + rest).ljust(80).encode()


def transport_file(columns, rows):
    """A made-up file; ``columns`` are (name, kind, width), ``rows`` lists of bytes."""
    at, out = 0, b"".join([
        record("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!", "0" * 30), record("SAS     SAS     SASLIB  9.4"), record("01JAN17:00:00:00"),
        record("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!", "000000000000000001600000000140"),
        record("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!", "0" * 30), record("SAS     ANSWERS SASDATA 9.4"), record("01JAN17:00:00:00"),
        record("HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!", f"000000{len(columns):04d}" + "0" * 20)])
    for i, (name, kind, width) in enumerate(columns):
        out += struct.pack(">hhhh8s40s8shhh2s8shhl52s", kind, 0, width, i + 1, name.ljust(8).encode(), b" " * 40, b" " * 8, 0, 0, 0, b"  ", b" " * 8, 0, 0, at, b"")
        at += width
    out = out.ljust(-(-len(out) // 80) * 80) + record("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!", "0" * 30) + b"".join(b"".join(r) for r in rows)
    return out.ljust(-(-len(out) // 80) * 80)


NUMBERS = [("4110000000000000", 1.0), ("C276A00000000000", -118.625), ("4028000000000000", 0.15625), ("0000000000000000", 0.0),
           ("2E00000000000000", None), ("4100000000000000", None), ("5F00000000000000", None), ("4B3D1E3821187000", 4199999967623.0)]


def test_numbers_and_texts_from_hand_made_bytes(spark):
    rows = [[b"ab ", bytes.fromhex(h), bytes.fromhex(h)[:4]] for h, _ in NUMBERS[:-1]] + [[b"   ", bytes.fromhex(NUMBERS[-1][0]), b"\x41\x20\0\0"]]
    content = transport_file([("T", 2, 3), ("LONG", 1, 8), ("SHORT", 1, 4)], rows)
    files = with_layout(spark.createDataFrame([("a", content)], "name string, content binary"))
    got = [tuple(r) for r in observations(files, {"SHORT": "short", "LONG": "long"}, {"T": "t"}, ["name"]).collect()]
    assert [r[2] for r in got[:-1]] == [r[1] for r in got[:-1]] == [v for _, v in NUMBERS[:-1]]
    assert got[-1][1] == 2.0 and got[-1][3] is None and {r[3] for r in got[:-1]} == {"ab"}
    assert got[-1][2] == int("3D1E3821187000", 16) / 16 ** (78 - 0x4B)


def test_every_unusable_file_has_a_reason(spark):
    sound = transport_file([("A", 1, 8), ("B", 1, 8)], [[bytes.fromhex("4110000000000000")] * 2] * 11)
    cases = {"sound": sound, "page": b"<html>try again later</html>", "empty": b"", "null": None, "short": sound[:400], "no rows": transport_file([("A", 1, 8), ("B", 1, 8)], []),
             "cut": sound[:-17], "lacks": transport_file([("A", 1, 8)], [[b"\0" * 8]])}
    files = with_missing_columns(with_layout(spark.createDataFrame(list(cases.items()), "name string, content binary")), ["A", "B"])
    assert {r.name: r.problem for r in files.collect()} == {
        "sound": None, "no rows": None, "page": "not a transport file", "empty": "not a transport file", "null": "not a transport file",
        "short": "damaged header", "cut": "cut off", "lacks": "no column B"}
    assert [tuple(r) for r in observations(files, {"A": "a", "B": "b"}, {}, ["name"]).collect()] == [("sound", 1.0, 1.0)] * 11


def test_a_header_is_read_once_for_all_columns(spark):
    columns = [(f"C{i}", 1, 8) for i in range(40)]
    content = transport_file(columns, [[bytes.fromhex("4110000000000000")] * 40] * 3)
    files = with_missing_columns(with_layout(spark.createDataFrame([("a", content)], "name string, content binary")), [c[0] for c in columns])
    rows = observations(files, {c[0]: c[0].lower() for c in columns}, {}, ["name"])
    assert rows._jdf.queryExecution().executedPlan().toString().count("BatchEvalPython") == 1
    assert [tuple(r) for r in rows.collect()] == [("a", *[1.0] * 40)] * 3


def test_same_interviews_as_a_second_reader(spark, sf001, scratch):
    transport.write_survey_files(spark, sf001, f"{scratch}/files")
    got = spark.read.parquet(f"{scratch}/files/interviews").toPandas().set_index("record_id").sort_index()
    rejected = {r.file_name: r.problem for r in spark.read.parquet(f"{scratch}/files/rejected").collect()}
    parts = []
    for row in spark.read.parquet(f"{sf001}/survey_files.parquet").collect():
        if row.content.startswith(b"HEADER RECORD"):
            table = pd.read_sas(io.BytesIO(row.content), format="xport", encoding="latin-1")
            if {*transport.ANSWERS, *transport.TEXTS} <= set(table.columns):
                assert row.file_name not in rejected
                parts.append(table.assign(wave=row.wave))
                continue
        assert row.file_name in rejected
    want = pd.concat(parts).set_index("RECNO").sort_index()
    assert len(want) == len(got) > 0 and got.index.is_unique and (got.index == want.index).all()
    for column, name in [*list(transport.ANSWERS.items())[1:], ("wave", "wave")]:
        pd.testing.assert_series_equal(got[name].astype(float), want[column].astype(float), check_names=False, check_index=False, rtol=1e-15)
    dates = [datetime.datetime.strptime(d, "%m%d%Y").date() if isinstance(d, str) and d.strip() else None for d in want["INTDATE"]]
    assert [d if isinstance(d, datetime.date) else None for d in got["interview_date"]] == dates
    with pytest.raises(ValueError, match="xpt"):
        transport.write_survey_files(spark, sf001, f"{scratch}/strict", strict=True)
