"""Texts of an Arrow column as one byte array, cut into words and hashed without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once: small enough for the processor's cache.
PIECE_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
#: One random odd number for each byte value.
BYTE_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most`` bytes: the first row, the bytes, and where each row begins.

    A null counts as an empty text. A longer text makes a run of its own and is never cut.
    """
    flat = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_powers: dict[str, np.ndarray] = {"on": np.ones(1, np.uint64), "back": np.ones(1, np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 ** 64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 2 * PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def hash_values(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs [start, end) of coded values, equal wherever the runs are."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("on", _STEP, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("back", _BACK, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end), equal wherever the strings are."""
    return hash_values(BYTE_CODES[data], starts, ends)


def spans_where(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest stretches of True that stay in one row: starts, ends, and how many each row has."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets) - 1, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(inside)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values in each row, 0 for rows without any."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` neighbours, one for each start; rows must be told apart by the caller."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out *= MULTIPLIER
        out += hashes[k:k + len(out)]
    return mix(out)


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbours stands, the first one at a tie."""
    best, at, reach = values, np.arange(len(values)), 1
    while reach < width:
        shift = min(reach, width - reach)
        n = len(best) - shift
        if n <= 0:
            return at[:0]
        later = best[shift:] < best[:n]
        best, at = np.where(later, best[shift:], best[:n]), np.where(later, at[shift:], at[:n])
        reach += shift
    return at


LOWER = bytes(range(256)).lower()
#: Words are runs of digits, letters and all characters beyond ASCII.
IN_WORD = np.array([c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 for c in range(256)])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and where each row's words begin."""
    folded = np.frombuffer(data.tobytes().translate(LOWER), np.uint8)
    starts, ends, counts = spans_where(IN_WORD[folded], offsets)
    return hash_spans(folded, starts, ends), np.concatenate([[0], np.cumsum(counts)])
