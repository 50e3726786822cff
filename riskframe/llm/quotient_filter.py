"""Counting quotient filters: compact and lossless counters of packed word n-grams.

An n-gram of up to four word ids fills two halves of equal width.  A Feistel
network permutes them, which spreads the n-grams evenly and can be undone.  The
leading bits of the result, the quotient, say where an entry is kept and are
written in unary, about two bits an entry; all bits that remain are kept, so two
n-grams never share a counter.  Filters are sorted, so those of several shards
merge range by range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIZES = (2, 3, 4)
ROUNDS = 4
ESCAPE = 255  # a count that needs more than one byte


@dataclass
class Counts:
    """Permuted n-grams in ascending order, as two halves, with how often each occurs."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    def __len__(self) -> int:
        return len(self.count)

    def part(self, chosen) -> Counts:
        return Counts(self.left[chosen], self.right[chosen], self.count[chosen])


def _mixed(half: np.ndarray, step: int, width: int) -> np.ndarray:
    x = half * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step + 1)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(29)) >> np.uint64(64 - width)


def permuted(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    for step in range(ROUNDS):
        left, right = right, left ^ _mixed(right, step, width)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The halves that :func:`permuted` was given."""
    for step in reversed(range(ROUNDS)):
        left, right = right ^ _mixed(left, step, width), left
    return left, right


def _grouped(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order of the n-grams, both halves in that order, and where each distinct one begins."""
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    if ((left[1:] == left[:-1]) & (right[1:] != right[:-1])).any():
        again = np.lexsort((right, left))
        order, left, right = order[again], left[again], right[again]
    new = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    return order, left, right, np.flatnonzero(np.concatenate(([True], new))[:len(left)])


def merged(parts: list[Counts]) -> Counts:
    """One sorted table of counters from several, adding up what they share."""
    if len(parts) == 1:
        return parts[0]
    order, left, right, heads = _grouped(np.concatenate([p.left for p in parts]), np.concatenate([p.right for p in parts]))
    count = np.concatenate([p.count for p in parts])
    return Counts(left[heads], right[heads], np.add.reduceat(count[order], heads) if len(heads) else count)


def counted(ids: np.ndarray, bits: int) -> Counts:
    """Count the runs of two to four ids in ``ids``; no run crosses a 0, and an id fills at most ``bits`` bits."""
    ids = ids.astype(np.uint64)
    lefts, rights = [], []
    alive = ids != 0
    for size in SIZES:
        tail = len(ids) - size + 1
        if tail <= 0:
            break
        alive = alive[:tail] & (ids[size - 1:] != 0)
        at = np.flatnonzero(alive)
        word = [ids[at + i] if i < size else np.uint64(0) for i in range(4)]
        left, right = (a << np.uint64(bits) | b for a, b in (word[:2], word[2:]))
        halves = permuted(left, np.broadcast_to(right, left.shape), 2 * bits)
        lefts.append(halves[0])
        rights.append(halves[1])
    if not lefts:
        return Counts(*(np.zeros(0, np.uint64),) * 2, np.zeros(0, np.int64))
    _, left, right, heads = _grouped(np.concatenate(lefts), np.concatenate(rights))
    return Counts(left[heads], right[heads], np.diff(np.append(heads, len(left))))


def ngrams(counts: Counts, bits: int) -> np.ndarray:
    """The word ids of every counter, four to a row; 0 stands for no word."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([x for half in restored(counts.left, counts.right, 2 * bits)
                     for x in (half >> np.uint64(bits), half & mask)], axis=1).astype(np.int64)


def _cut(numbers: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` bits of each number, in whole bytes."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8].tobytes()


def _uncut(data: bytes, bits: int, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    out[:, :(bits + 7) // 8] = np.frombuffer(data, np.uint8).reshape(count, (bits + 7) // 8)
    return out.reshape(-1).view("<u8").astype(np.uint64)


def _layout(entries: int, width: int, leading: int) -> tuple[int, int, int]:
    """Bits of the quotient, and those of the left half that remain: beside the right half, and before it."""
    slots = min(entries.bit_length(), width - leading)
    rest = width - leading - slots
    beside = min(rest, 64 - width)
    return slots, beside, rest - beside


def packed(counts: Counts, width: int, leading: int) -> dict:
    """A filter of counters that agree in their ``leading`` first bits, which are left out."""
    entries = len(counts)
    slots, beside, before = _layout(entries, width, leading)
    quotient = (counts.left >> np.uint64(beside + before)).astype(np.int64) & (1 << slots) - 1
    runs = np.ones(entries + (1 << slots), bool)  # an entry is a 1, the end of a slot a 0
    runs[np.cumsum(np.bincount(quotient, minlength=1 << slots)) + np.arange(1 << slots)] = False
    near = counts.right
    if beside:
        near = near | (counts.left & np.uint64((1 << beside) - 1)) << np.uint64(width)
    small = np.minimum(counts.count, ESCAPE).astype(np.uint8)
    return {"entries": entries, "runs": np.packbits(runs).tobytes(),
            "remainders": _cut(near, width + beside) + _cut(counts.left >> np.uint64(beside) & np.uint64((1 << before) - 1), before),
            "counts": small.tobytes() + counts.count[small == ESCAPE].astype("<i8").tobytes()}


def unpacked(row: dict, width: int, leading: int, prefix: int) -> Counts:
    """The counters of a filter whose left-out first bits are ``prefix``."""
    entries = row["entries"]
    slots, beside, before = _layout(entries, width, leading)
    runs = np.unpackbits(np.frombuffer(row["runs"], np.uint8), count=entries + (1 << slots)).astype(bool)
    left = np.uint64(prefix << slots) | (np.flatnonzero(runs) - np.arange(entries)).astype(np.uint64)
    cut = entries * ((width + beside + 7) // 8)
    near = _uncut(row["remainders"][:cut], width + beside, entries)
    if before:
        left = left << np.uint64(before) | _uncut(row["remainders"][cut:], before, entries)
    if beside:
        left = left << np.uint64(beside) | near >> np.uint64(width)
        near &= np.uint64((1 << width) - 1)
    count = np.frombuffer(row["counts"], np.uint8, entries).astype(np.int64)
    count[count == ESCAPE] = np.frombuffer(row["counts"], "<i8", offset=entries)
    return Counts(left, near, count)
