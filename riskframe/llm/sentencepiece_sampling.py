"""Sampled SentencePiece encoding and lossless decoding.

A text can be cut into vocabulary pieces in many ways, which form a lattice.
Forward filtering adds up the weight of all ways to reach each character;
backward sampling then draws one way, each with its share of the total.  The
draws depend only on the row's key and the position, so a rerun gives the same
pieces whatever the partitions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581  # the mark that stands for a space inside pieces
# No piece holds a space mark after another character, so texts fall apart
# into these units without losing any way of cutting them.
UNIT = re.compile(r" *[^ ]+| +")
CHARS_AT_ONCE = 2_000_000
UNIT_CHARS_AT_ONCE = 200_000
CHAR_BITS = 21


@dataclass
class Pieces:
    """A vocabulary laid out for array look-ups.

    ``arcs`` holds the sorted steps of a prefix tree, each node and character
    packed in one number, and ``to`` the nodes they lead to; ``roots`` holds the
    first steps once more, by character, and ``inner`` tells which nodes lead
    on.  ``piece_at`` is the piece that ends at a node or -1, ``weight`` its log
    weight, and ``spelled`` what each piece stands for.
    """

    arcs: np.ndarray
    to: np.ndarray
    roots: np.ndarray
    inner: np.ndarray
    piece_at: np.ndarray
    weight: np.ndarray
    byte_ids: np.ndarray
    byte_weight: float
    spelled: list[bytes]


def load_pieces(path: str | None = None, smoothing: float = 0.5) -> Pieces:
    """Read a model file; the default is the one in the folder that TOKENIZER_DIR names.

    Merge ranks become Zipf weights, since the file of a merge vocabulary
    holds ranks and no probabilities.  ``smoothing`` 1 draws from those
    weights as they are, 0 draws every way of cutting alike.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.get_piece_size()
    steps, piece_at, spelled = {}, [-1], []
    byte_ids = np.full(256, -1, np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
            continue
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
            continue
        spelled.append(piece.replace(chr(SPACE), " ").encode())
        node = 0
        for char in piece:
            key = node << CHAR_BITS | ord(char)
            if key not in steps:
                steps[key] = len(piece_at)
                piece_at.append(-1)
            node = steps[key]
        piece_at[node] = i
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary has no piece for every byte")
    arcs = np.array(sorted(steps), np.int64)
    to = np.array([steps[k] for k in arcs.tolist()], np.int32)
    firsts = arcs[arcs < 1 << CHAR_BITS]
    roots = np.zeros(firsts.max() + 2, np.int32)
    roots[firsts] = to[:len(firsts)]
    inner = np.zeros(len(piece_at), bool)
    inner[arcs >> CHAR_BITS] = True
    ranks = np.array([max(0.0, -model.get_score(i)) for i in range(size)])
    weight = -smoothing * np.log(ranks + 10)
    return Pieces(arcs, to, roots, inner, np.array(piece_at, np.int32), weight, byte_ids, float(-smoothing * np.log(size + 10)), spelled)


def decode(ids, pieces: Pieces) -> str:
    """The text that was encoded; the first piece's added space is taken off again."""
    return b"".join([pieces.spelled[i] for i in ids])[1:].decode()


def restores(ids: pa.ListArray, texts: list[str], pieces: Pieces) -> list[bool]:
    """Whether decoding gives back each text; :func:`decode` for many texts at once."""
    spelled = pa.array(pieces.spelled, pa.binary()).take(ids.values)
    decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled), b"")
    return [d.as_py() == b" " + t.encode() for d, t in zip(decoded, texts)]


def _spelled_bytes(piece: np.ndarray) -> np.ndarray:
    """How many pieces an edge stands for: one, or the bytes of the character -piece - 1."""
    return np.where(piece >= 0, 1, 1 + (-piece > 0x80) + (-piece > 0x800) + (-piece > 0x10000))


def _lattice(units: list[str], pieces: Pieces):
    """Edges of the units' lattices with the chance of each among those that end at the same node.

    Units lie one after the other; a unit of n characters has n + 1 nodes.
    Returns the units' last nodes, and per edge its first node, its piece (or
    minus the character that is spelled in bytes), and the search keys: the
    edge's last node plus the running sum of chances.
    """
    chars = np.frombuffer("".join(units).encode("utf-32-le"), np.int32)
    sizes = np.fromiter(map(len, units), np.int32, len(units))
    ends = np.cumsum(sizes + 1, dtype=np.int32) - 1
    unit = np.repeat(np.arange(len(units), dtype=np.int32), sizes)
    first = np.arange(len(chars), dtype=np.int32) + unit  # node before each character
    room = ends[unit] - first  # characters left in the unit
    looked = np.where(chars == 32, SPACE, np.where(chars == SPACE, 0, chars))
    node = pieces.roots[np.minimum(looked, len(pieces.roots) - 1)]
    single = pieces.piece_at[node] >= 0
    at, depth, found = np.flatnonzero(node).astype(np.int32), 1, []
    node = node[at]
    while len(at):
        piece = pieces.piece_at[node]
        whole = piece >= 0
        found.append((first[at[whole]], first[at[whole]] + np.int32(depth), piece[whole]))
        on = pieces.inner[node] & (room[at] > depth)
        at, node = at[on], node[on]
        keys = node.astype(np.int64) << CHAR_BITS | looked[at + depth]
        place = np.minimum(np.searchsorted(pieces.arcs, keys), len(pieces.arcs) - 1)
        on = pieces.arcs[place] == keys
        at, node = at[on], pieces.to[place[on]]
        depth += 1
    odd = np.flatnonzero(~single)
    found.append((first[odd], first[odd] + np.int32(1), -chars[odd] - np.int32(1)))
    start, end, piece = map(np.concatenate, zip(*found))
    known = len(piece) - len(odd)
    weight = np.concatenate((pieces.weight[piece[:known]], _spelled_bytes(piece[known:]) * pieces.byte_weight))
    order = np.argsort(end, kind="stable")
    start, end, piece, weight = start[order], end[order], piece[order], weight[order]
    # nodes at the same distance from their unit's start are settled together
    distance = end - np.repeat(ends - sizes, sizes + 1)[end]
    farthest = int(distance.max())
    order = np.argsort(distance.astype(np.uint16) if farthest < 1 << 16 else distance, kind="stable")
    total, chance = np.zeros(ends[-1] + 1), np.empty(len(end))
    bounds = np.concatenate(([0], np.bincount(distance, minlength=farthest + 1)[1:].cumsum()))
    for a, b in zip(bounds[:-1], bounds[1:]):
        edges = order[a:b]
        to = end[edges]
        reach = total[start[edges]] + weight[edges]
        heads = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
        many = np.diff(np.append(heads, b - a))
        top = np.maximum.reduceat(reach, heads)
        share = np.exp(reach - np.repeat(top, many))
        sums = np.add.reduceat(share, heads)
        total[to[heads]] = top + np.log(sums)
        chance[edges] = share / np.repeat(sums, many)
    run = np.cumsum(chance)
    heads = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
    many = np.diff(np.append(heads, len(end)))
    run -= np.repeat(run[heads] - chance[heads], many)
    run[heads + many - 1] = 1.0
    return ends, start, piece, end + run


def _lattices(units: list[str], pieces: Pieces):
    """:func:`_lattice` in slices, which bounds the memory for its working arrays."""
    slices = np.cumsum(np.fromiter(map(len, units), np.int64, len(units))) // UNIT_CHARS_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(units)]
    found, nodes = [], 0
    for a, b in zip(bounds[:-1], bounds[1:]):
        ends, start, piece, keys = _lattice(units[a:b], pieces)
        found.append((ends + np.int32(nodes), start + np.int32(nodes), piece, keys + nodes))
        nodes += int(ends[-1]) + 1
    return map(np.concatenate, zip(*found))


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that mix a 64-bit seed with a step."""
    x = seed + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(34)).astype(float) / (1 << 30)


def _coded_units(texts: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Units per text, and all units in order as codes into the distinct ones."""
    units = [UNIT.findall(" " + t) for t in texts]
    return (np.fromiter(map(len, units), np.int64, len(units)),
            pa.array(chain.from_iterable(units), pa.string()).dictionary_encode())


def sample_pieces(texts: list[str], seeds: np.ndarray, pieces: Pieces) -> pa.ListArray:
    """Draw one encoding of each text; ``seeds`` are 64-bit row keys."""
    counts, coded = _coded_units(texts)
    which = coded.indices.to_numpy()
    ends, start, piece, keys = _lattices(coded.dictionary.to_pylist(), pieces)
    begins = np.concatenate(([0], ends[:-1] + 1))
    place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = np.repeat(seeds.astype(np.uint64), counts) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    live = np.argsort(which, kind="stable")  # neighbours then look up neighbouring edges
    node, drawn = ends[which[live]], []
    while len(live):
        edge = np.searchsorted(keys, node + _uniform(seed[live], len(drawn)), side="right")
        drawn.append((live, piece[edge]))
        node = start[edge]
        on = node > begins[which[live]]
        live, node = live[on], node[on]
    # a drawn edge is one piece, or one character in up to four bytes
    widths = [_spelled_bytes(p) for _, p in drawn]
    length = np.zeros(len(which), np.int64)
    for (live, _), width in zip(drawn, widths):
        length[live] += width
    last = np.cumsum(length)
    out = np.empty(last[-1], np.int32)
    for (live, p), width in zip(drawn, widths):
        last[live] -= width
        plain = p >= 0
        out[last[live[plain]]] = p[plain]
        for at, char in zip(last[live[~plain]], -p[~plain] - 1):
            spelled = pieces.byte_ids[list(chr(char).encode())]
            out[at:at + len(spelled)] = spelled
    ends = np.concatenate(([0], np.add.reduceat(length, np.cumsum(counts) - counts).cumsum()))
    return pa.ListArray.from_arrays(ends.astype(np.int32), out)


def encode_documents(docs: DataFrame, pieces: Pieces, seed: int = 5) -> DataFrame:
    """Sampled piece ids of every document.

    Returns one row per input row: ``doc_id``, ``ids``, ``n_pieces`` and
    ``restored`` (decoding gave back the text).  A null text is encoded like
    an empty one, as the one piece that stands for the added first space.
    Rows with the same ``doc_id`` and text get the same pieces.  Other columns
    are ignored; an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = np.cumsum(pc.utf8_length(batch["text"]).to_numpy()) // CHARS_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = batch.slice(a, b - a)
                if len(part):
                    texts = part["text"].to_pylist()
                    ids = sample_pieces(texts, part["key"].to_numpy(), pieces)
                    yield pa.RecordBatch.from_arrays([part["doc_id"], ids, pa.array(restores(ids, texts, pieces))],
                                                     ["doc_id", "ids", "restored"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    encoded = rows.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, restored boolean")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "restored")


def piece_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sampled SentencePiece encoding of every document."""
    return encode_documents(read_table(spark, table_dir, "documents"), load_pieces())
