"""SAS transport files (XPORT version 5) decoded in Arrow batches.

A file is a run of 80-byte header records, one 140-byte description per column,
and fixed-width observations.  The descriptions say where each column lies, so
only the wanted columns of an observation are ever decoded.  Numbers are
big-endian hexadecimal floating point: a sign bit, a power of 16 and a fraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

RECORD = 80
FIRST_COLUMN = 8 * RECORD  # the column descriptions follow eight header records
HEADER = b"HEADER RECORD*******"


def _layout(content: bytes | None) -> tuple[tuple, str | None]:
    """Where the columns and observations of one file lie, and why it can't be read."""
    def number(at: int) -> int:
        digits = content[at:at + 4].strip()
        return int(digits) if digits.isdigit() else 0

    unknown = (None, None, None, None)
    if not (content or b"").startswith(HEADER + b"LIBRARY"):
        return unknown, "not a transport file"
    count, size = number(FIRST_COLUMN - RECORD + 54), number(3 * RECORD + 74)
    first = FIRST_COLUMN + -(-count * size // RECORD) * RECORD + RECORD
    if count == 0 or size < 88 or not content[first - RECORD:first].startswith(HEADER + b"OBS"):
        return unknown, "damaged header"
    described = [content[at:at + size] for at in range(FIRST_COLUMN, FIRST_COLUMN + count * size, size)]
    columns = [(d[8:16].decode(errors="replace").strip(" ").upper(), *(int.from_bytes(d[a:b]) for a, b in ((0, 2), (4, 6), (84, 88)))) for d in described]
    width = sum(c[2] for c in columns)
    if width == 0:
        return (columns, width, first, None), "damaged header"
    observations = (len(content) - first) // width
    # files end on a full record, so less than one record of blanks may follow the observations
    whole = len(content) % RECORD == 0 and not content[first + observations * width:].strip(b" ")
    return (columns, width, first, observations), None if whole else "cut off"


def with_layout(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``layout`` (where each column lies, how wide an observation is, how many there are) and ``problem``.

    ``problem`` is null for a sound file; otherwise it says why the file can't be
    read: ``not a transport file``, ``damaged header`` or ``cut off``.  A file has
    one member.
    """
    found = "layout struct<columns: array<struct<name: string, kind: bigint, width: int, at: int>>, width: int, first: int, observations: int>, problem string"
    read = F.udf(_layout, found, useArrow=False).asNondeterministic()  # otherwise Spark would repeat it for every use of a result
    return files.withColumn("_read", read(content)).withColumns({"layout": F.col("_read.layout"), "problem": F.col("_read.problem")}).drop("_read")


def with_missing_columns(files: DataFrame, required: list[str]) -> DataFrame:
    """Give files of :func:`with_layout` that lack a required column the problem ``no column X, Y``."""
    names = F.array(*[F.lit(c) for c in required])
    absent = F.array_except(names, F.transform("layout.columns", lambda c: c["name"]))
    return files.withColumn("problem", F.coalesce("problem", F.when(F.size(absent) > 0, F.concat(F.lit("no column "), F.array_join(absent, ", ")))))


def _numbers(fields: np.ndarray) -> pa.Array:
    """The numbers in ``fields``, one row of bytes each; a missing value is null.

    A missing value is a first byte (a point, a letter or an underscore) and no
    fraction; zero has no first byte either.
    """
    digits = np.zeros((len(fields), 8), np.uint8)  # short fields lack the last digits
    digits[:, :fields.shape[1]] = fields[:, :8]
    whole = digits.view(">u8").ravel().astype(np.uint64)
    power, fraction = (whole >> 56).astype(int) & 127, whole & (2 ** 56 - 1)
    size = np.ldexp(fraction.astype(float), 4 * (power - 78))
    return pa.array(np.where(whole >> 63, -size, size) + 0.0, mask=(fraction == 0) & (power != 0))


def _texts(fields: np.ndarray) -> pa.Array:
    data, width = np.ascontiguousarray(fields).tobytes(), fields.shape[1]
    return pa.array([data[i * width:(i + 1) * width] for i in range(len(fields))], pa.binary())


def observations(files: DataFrame, numbers: dict[str, str], texts: dict[str, str], keep: list[str], content: str = "content") -> DataFrame:
    """One row per observation of the sound files: the columns in ``keep``, then the decoded ones.

    ``numbers`` and ``texts`` map a file's column to its new name.  Numbers come
    as double, texts without trailing blanks and null if blank.  A file is decoded
    column by column, all its observations at once.
    """
    wanted = {**numbers, **texts}
    places = F.array(*[F.expr(f"filter(layout.columns, c -> c.name = '{name}')[0]") for name in wanted])
    sound = files.where("problem is null and layout.observations > 0").select(
        *keep, F.struct("layout.first", "layout.width", "layout.observations", places.alias("places")).alias("_layout"), F.col(content).alias("_content"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, layout in enumerate(batch.column("_layout").to_pylist()):
                n, width = layout["observations"], layout["width"]
                rows = np.frombuffer(batch.column("_content")[i].as_buffer(), np.uint8, n * width, layout["first"]).reshape(n, width)
                # narrow observations of blanks at the very end only fill up the last record
                sure = max(n - RECORD // width, 0)
                rows = np.concatenate([rows[:sure], rows[sure:][(rows[sure:] != ord(" ")).any(1)]])
                columns = [batch.column(name).take(pa.array(np.full(len(rows), i))) for name in keep]
                for name, place in zip(wanted, layout["places"]):
                    read, kind = (_numbers, pa.float64()) if name in numbers else (_texts, pa.binary())
                    columns.append(read(rows[:, place["at"]:place["at"] + place["width"]]) if place else pa.nulls(len(rows), kind))
                yield pa.RecordBatch.from_arrays(columns, [*keep, *wanted.values()])

    fields = [StructField(new, DoubleType() if name in numbers else BinaryType()) for name, new in wanted.items()]
    decoded = sound.mapInArrow(decode, StructType([*sound.select(*keep).schema, *fields]))
    return decoded.withColumns({new: F.expr(f"nullif(rtrim(cast(`{new}` as string)), '')") for new in texts.values()})
