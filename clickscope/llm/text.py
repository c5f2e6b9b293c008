"""Texts of an Arrow column as numpy bytes, with 64-bit hashes of words, shingles and substrings.

All functions work on a block of whole texts laid end to end: ``data`` holds
their UTF-8 bytes and ``offsets`` (one more than texts) their bounds. Blocks
keep the memory of a task bounded whatever the size of an Arrow batch; only a
single text longer than a block makes a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_U64 = np.uint64
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1

# White space that separates words: space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Lower-cases A to Z and leaves every other byte, so multi-byte characters stay whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64))
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n and their inverses modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and offsets without copying the text; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, bounds, values = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, data, offsets) of runs of whole texts of about ``block_bytes``."""
    data, offsets = utf8(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash from which ``piece_hashes`` takes any substring's hash."""
    up, _ = _power_table(len(data))
    out = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=out[1:])
    return out


def piece_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end); equal substrings have equal hashes wherever they lie."""
    _, down = _power_table(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(_U64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without white space inside one text), and each text's word bounds."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[data]
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    # A text that begins right after another's last letter begins a word of its own.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[solid[cuts] & solid[cuts + 1]]
    begins[joined] = ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text."""
    return np.diff(words(data, offsets)[2])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted 64-bit hashes, letters A to Z lower-cased.

    A text with fewer words counts its whole word sequence as one shingle; a
    text without words has an empty set.
    """
    data = LOWER[data]
    start, end, bounds = words(data, offsets)
    hashes = piece_hashes(prefix_hashes(data), start, end)
    last = np.repeat(bounds[1:], np.diff(bounds))  # where the word's text ends
    at = np.arange(len(hashes))
    first = np.repeat(bounds[:-1], np.diff(bounds))
    at = at[(at + size <= last) | ((at == first) & (last - first < size))]
    out = np.zeros(len(at), _U64)
    for j in range(size):
        inside = at + j < last[at] if len(at) else np.zeros(0, bool)
        nxt = hashes[np.minimum(at + j, max(len(hashes) - 1, 0))] if len(at) else out
        out = np.where(inside, mix(out * _U64(_BASE) + nxt), out)
    cut = np.searchsorted(at, bounds)
    sets = []
    for a, b in zip(cut[:-1], cut[1:], strict=True):
        one = np.sort(out[a:b])
        sets.append(one[np.concatenate(([True], one[1:] != one[:-1]))] if len(one) else one)
    return sets


def gram_slots(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hashed slot of the ``size``-byte gram that starts at each byte; ``2**bits`` where it would leave its text."""
    out = np.full(len(data), 1 << bits, np.int32)
    if len(data) < size:
        return out
    n = len(data) - size + 1
    grams = np.full(n, size, np.uint32)
    for j in range(size):
        grams *= np.uint32(0x01000193)
        grams ^= data[j:j + n]
    grams *= np.uint32(0x9E3779B1)
    out[:n] = grams >> np.uint32(32 - bits)
    ends = offsets[1:]
    for j in range(1, size):
        out[np.maximum(ends - j, offsets[:-1])[ends > offsets[:-1]]] = 1 << bits
    return out


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's bytes; zero for an empty text."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], 0, dtype=np.float64)
    return out
