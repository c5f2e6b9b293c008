"""Lossless compression of token ids: mixed order-0, 1 and 2 predictions driving a range coder.

A block of ids is cut into equal lanes that are coded in step, one id of each
lane at a time, so numpy works on all lanes at once. The lanes share one
model, which starts empty in every block and learns only from ids already
coded; any block can therefore be read alone, and its checksum is verified.

The model gives every id its order-0 share. The ids that last followed the
same one and the same two ids get extra shares, mixed by how often such
predictions, at the same confidence, have been right so far in the block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 256  # ids of a lane in a full block
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"CMR1"
_LOW = np.uint64(0xFFFFFFFF)
_ONE = np.uint64(1 << 32)
_SHIFT = np.uint64(32)
_SURE = 7  # highest confidence of a prediction
_SURE_BITS = 3
_SLOTS = 20  # bits of a slot of two preceding ids


class _Model:
    """Predictions for the next id of every lane, learned from the ids before it."""

    def __init__(self, lanes: int, vocabulary: int):
        self.bits = max(18, vocabulary.bit_length() + 2)
        self.counts = np.zeros(vocabulary, np.int64)
        self.pending: list[np.ndarray] = []
        self.slots = np.zeros((2, lanes), np.int64)
        self.last = np.zeros(lanes, np.uint32)
        # The id that is expected in each slot, with its confidence in the lowest bits.
        self.expected = [np.zeros(vocabulary, np.int32), np.zeros(1 << _SLOTS, np.int32)]
        # By class of confidences: how often neither, order 1 and order 2 were right.
        self.right = np.tile([4.0, 0.5, 0.5], ((_SURE + 1) ** 2 * 2, 1))
        self.step = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.pending:
            self.counts += np.bincount(np.concatenate(self.pending), minlength=len(self.counts))
            self.pending = []
        room = (1 << self.bits) - len(self.counts)
        self.share = 1 + self.counts * room // max(int(self.counts.sum()), 1)
        self.bound = np.concatenate(([0], np.cumsum(self.share))).astype(np.int32)
        self.share = self.share.astype(np.int32)
        self.total = int(self.bound[-1])
        self.id_at = None

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids predicted by one and by two preceding ids, and the extra shares of each."""
        self.found = [table.take(slot) for table, slot in zip(self.expected, self.slots, strict=True)]
        self.guess = [found >> _SURE_BITS for found in self.found]
        self.sure = [found & _SURE for found in self.found]
        differ = self.guess[0] != self.guess[1]
        self.kind = ((self.sure[0] << _SURE_BITS | self.sure[1]) << 1) | ~differ
        odds = (np.minimum(self.right[:, 1:] / self.right[:, :1], 30.0) * self.total).astype(np.int32)
        return self.guess[0], self.guess[1], odds[:, 0].take(self.kind) * differ, odds[:, 1].take(self.kind)

    def learn(self, ids: np.ndarray) -> None:
        hits = [guess == ids for guess in self.guess]
        outcome = np.where(hits[1], 2, hits[0])
        self.right += np.bincount(self.kind * 3 + outcome, minlength=self.right.size).reshape(self.right.shape)
        fresh = ids << _SURE_BITS
        for table, slot, found, sure, hit in zip(self.expected, self.slots, self.found, self.sure, hits, strict=True):
            table[slot] = np.where(hit, found + (sure < _SURE), np.where(sure > 0, found - 1, fresh))
        own = ids.astype(np.uint32)
        self.slots[0] = ids
        self.slots[1] = (own * np.uint32(0x9E3779B1) + self.last * np.uint32(0x85EBCA77)) >> np.uint32(32 - _SLOTS)
        self.last = own
        self.pending.append(ids)
        self.step += 1
        if self.step < 8 or self.step % 16 == 0:
            self._refresh()

    def find(self, at: np.ndarray, one: np.ndarray, two: np.ndarray, extra_one: np.ndarray, extra_two: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the positions ``at``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.share), dtype=np.int32), self.share)
        swap = one > two
        first, second = np.where(swap, two, one), np.where(swap, one, two)
        a, b = np.where(swap, extra_two, extra_one), np.where(swap, extra_one, extra_two)
        # Take the extra shares out of the position, the smaller id's first.
        at = np.maximum(at - a, np.minimum(at, self.bound.take(first + 1) - 1))
        at = np.maximum(at - b, np.minimum(at, self.bound.take(second + 1) - 1))
        return self.id_at.take(at)


def _share(model: _Model, ids, one, two, extra_one, extra_two):
    start = model.bound.take(ids) + extra_one * (one < ids) + extra_two * (two < ids)
    size = model.share.take(ids) + extra_one * (one == ids) + extra_two * (two == ids)
    return start.astype(np.uint64), size.astype(np.uint64)


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose range has become short, cut so that the upper half of ``low`` is settled."""
    short = np.flatnonzero(width < _ONE)
    a, w = low[short], width[short]
    open_end = (a >> _SHIFT) != ((a + w - np.uint64(1)) >> _SHIFT)
    width[short] = np.where(open_end, _ONE - (a & _LOW), w)
    return short


def encode_ids(ids: np.ndarray) -> bytes:
    """One self-contained block of any number of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, np.uint32)
    n, vocabulary = len(ids), int(ids.max(initial=0)) + 1
    if vocabulary > 1 << 22:
        raise ValueError("ids above 4,194,303 are not supported")
    lanes = max(1, -(-n // STEPS))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    owners, values = [], []
    for row in grid:
        guesses = model.predict()
        start, size = _share(model, row, *guesses)
        unit = width // (guesses[2] + guesses[3] + model.total).astype(np.uint64)
        low += unit * start
        width = unit * size
        short = _narrow(low, width)
        owners.append(short.astype(np.int32))
        values.append((low[short] >> _SHIFT).astype(np.uint32))
        low[short] <<= _SHIFT
        width[short] <<= _SHIFT
        model.learn(row)
    owners.append(np.arange(lanes, dtype=np.int32))
    values.append(((low + _LOW) >> _SHIFT).astype(np.uint32))
    owner = np.concatenate(owners)
    body = np.bincount(owner, minlength=lanes).astype("<u2").tobytes() + np.concatenate(values)[
        np.argsort(owner, kind="stable")].astype("<u4").tobytes()
    return _HEADER.pack(_MAGIC, n, lanes, steps, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ValueError."""
    if len(block) < _HEADER.size:
        raise ValueError("token block is cut short")
    magic, n, lanes, steps, vocabulary, ids_crc, body_crc = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size:]
    if magic != _MAGIC or zlib.crc32(body) != body_crc:
        raise ValueError("token block is damaged")
    lengths = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    words = np.concatenate((np.frombuffer(body, "<u4", offset=2 * lanes), [0, 0])).astype(np.uint64)
    end = np.cumsum(lengths)
    at = end - lengths

    def take(which: np.ndarray) -> np.ndarray:
        out = np.where(at[which] < end[which], words[at[which]], np.uint64(0))
        at[which] += at[which] < end[which]
        return out

    every = np.arange(lanes)
    model = _Model(lanes, vocabulary)
    code = (take(every) << _SHIFT) | take(every)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    grid = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        guesses = model.predict()
        total = guesses[2] + guesses[3] + model.total
        unit = width // total.astype(np.uint64)
        row = model.find(np.minimum(((code - low) // unit).astype(np.int64), total - 1).astype(np.int32), *guesses)
        start, size = _share(model, row, *guesses)
        low += unit * start
        width = unit * size
        short = _narrow(low, width)
        low[short] <<= _SHIFT
        width[short] <<= _SHIFT
        code[short] = (code[short] << _SHIFT) | take(short)
        grid[step] = row
        model.learn(row)
    ids = np.ascontiguousarray(grid.T).ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("token block decodes to other ids")
    return ids
