"""Documents to fixed-length training sequences, packed in tiers of context length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.tokens import TextEncoder, tokenizer_json

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 18  # tokens of a step group

_PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long, step_id long, ids binary")


class TierPacker:
    """Packs pieces of documents into sequences as long as one of the tiers.

    A piece is (document, start, length). Whole windows are cut from a
    document first; the rest waits in the tier of the shortest window that
    holds it. ``pack`` serves the longest rests first and fills the gap behind
    each with the longest waiting pieces that fit. If none fits, the shortest
    one is cut. Once too little is left for a full window, the rest is cut at
    powers of two, so no sequence needs padding.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.lengths = 0  # bit n is set while pieces of length n wait

    def _put(self, doc: int, start: int, length: int) -> None:
        self.waiting[length].append((doc, start))
        self.lengths |= 1 << length

    def _take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        return doc, start, length

    def add(self, doc: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take one document in; yields the sequences that it fills alone."""
        window, start = self.tiers[-1], 0
        while length - start >= window:
            yield [(doc, start, window)]
            start += window
        if length > start:
            self._put(doc, start, length - start)

    def pack(self) -> Iterator[list[tuple[int, int, int]]]:
        """Pack everything that waits."""
        while self.lengths:
            sequence = [self._take(self.lengths.bit_length() - 1)]
            window = next(t for t in self.tiers if t >= sequence[0][2])
            gap = window - sequence[0][2]
            while gap and self.lengths:
                if fits := self.lengths & ((2 << gap) - 1):
                    sequence.append(self._take(fits.bit_length() - 1))
                else:
                    doc, start, length = self._take((self.lengths & -self.lengths).bit_length() - 1)
                    sequence.append((doc, start, gap))
                    self._put(doc, start + gap, length - gap)
                gap -= sequence[-1][2]
            if gap:
                yield from _at_powers(sequence)
            else:
                yield sequence


def _at_powers(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a run of pieces into sequences whose lengths are falling powers of two."""
    left = sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            if length > room:
                pieces.append((doc, start + room, length - room))
                length = room
            sequence.append((doc, start, length))
            room -= length
        yield sequence


def _packed(batches: Iterator[pa.RecordBatch], definition: str, tiers: tuple[int, ...], step_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition)
    # Numbers are unique over tasks and the same when a task runs again.
    number = step = TaskContext.get().partitionId() << 33
    filled: dict[int, tuple[int, int]] = {}  # by sequence length: current step and its tokens
    for whole in batches:
        for first, ids, bounds in encoder.encode(whole.column(1)):
            packer, rows, pieces = TierPacker(tiers), [], []
            sequences = (s for doc, n in enumerate(np.diff(bounds).tolist()) for s in packer.add(doc, n))
            for sequence in _chain(sequences, packer):
                size = sum(length for *_, length in sequence)
                now, tokens = filled.get(size, (-1, step_tokens))
                if tokens + size > step_tokens:
                    now, tokens, step = step, 0, step + 1
                filled[size] = now, tokens + size
                offset = 0
                for doc, start, length in sequence:
                    rows.append((doc, start, length, number, offset, size, now))
                    at = int(bounds[doc]) + start
                    pieces.append(ids[at:at + length].tobytes())
                    offset += length
                number += 1
            doc, start, length, sequence_id, offset, size, step_id = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [whole.column(0).take(pa.array(first + doc)), *map(pa.array, (start, length, np.diff(bounds)[doc], sequence_id, offset, size, step_id)),
                 pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id", "ids"])


def _chain(whole: Iterator[list], packer: TierPacker) -> Iterator[list]:
    yield from whole
    yield from packer.pack()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and pack all documents; one row per piece of a document.

    Returns doc_id, start (the document's ids before the piece), length,
    doc_tokens (with the end id), sequence_id, offset (in the sequence),
    sequence_tokens (its length: a tier, or a lower power of two at the end of
    a batch), step_id and ids (little-endian unsigned 32-bit). Sequences of
    one length are dealt to steps of at most ``step_tokens`` tokens, so steps
    hold equal work. Every id lies in exactly one piece.

    Each task packs the documents it reads, without a shuffle: a few thousand
    documents at a time already leave no padding. A NULL or empty text is its
    end id alone; NULL and repeated ids are packed like any other row. Only
    the two named columns are read. An empty table gives no rows.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_packed, definition=tokenizer_json(tokenizer), tiers=tiers, step_tokens=step_tokens), _PIECE)
