"""Document fingerprints by winnowing, and how alike two texts' fingerprints are."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WinnowParams:
    """Characters of a gram, and grams of a window.

    Two texts that share ``gram + window - 1`` characters in a row share a
    fingerprint entry there; shared runs shorter than ``gram`` are never seen.
    Short texts use narrower windows, whose entries include the wider ones'.
    """

    gram: int = 10
    window: int = 40


def winnow(text: str, params: WinnowParams = WinnowParams()) -> np.ndarray:
    """Chosen grams in text order, each as a 32-bit hash above its 32-bit position.

    Every window of grams gives its smallest hash, the rightmost of equal
    ones. A text shorter than a gram gives its whole self, an empty text none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint64)
    # Horner's rule by doubling: the hash of 2n characters from those of n.
    hashes, done, power = codes + np.uint64(1), 1, _BASE
    for bit in bin(min(params.gram, len(codes)))[3:]:
        with np.errstate(over="ignore"):
            hashes, done, power = hashes[:-done] * power + hashes[done:], done * 2, power * power
            if bit == "1":
                hashes, done, power = hashes[:-1] * _BASE + codes[done:] + np.uint64(1), done + 1, power * _BASE
    place = _LAST - np.arange(len(hashes), dtype=np.uint64)  # falls, so the rightmost of equal hashes is smallest
    least, width = (mix(hashes) & ~_LAST) | place, 1
    window = max(1, min(params.window, len(hashes) // 8))
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    least = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (least & ~_LAST) | (_LAST - (least & _LAST))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes, wherever they lie; 1 for two empty ones."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def _rows(batches: Iterator[pa.RecordBatch], params: WinnowParams, kept: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, len(whole), 500):
            batch = whole.slice(first, 500)
            texts = [[text or "" for text in column.to_pylist()] for column in batch.columns[1 + kept:]]
            prints = [[winnow(text, params) for text in column] for column in texts]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:1 + kept], pa.array(list(map(len, texts[0])), pa.int64()),
                *(pa.array([p.astype(">u8").tobytes().hex() for p in column], pa.string()) for column in prints),
                *(pa.array(list(map(likeness, prints[0], column)), pa.float64()) for column in prints[1:]),
            ], [str(k) for k in range(kept + 2 * len(texts) + 1)])


def fingerprint_documents(docs: DataFrame, params: WinnowParams = WinnowParams(), id_col: str = "doc_id",
                          text_col: str = "text", compare: tuple[str, ...] = (),
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint every whole text, and compare it with other texts of its row.

    Returns ``id_col``, the columns named in ``keep``, n_chars, fingerprint, and for each column c named in
    ``compare`` c_fingerprint and near_c (0 to 1). A fingerprint is text of 16
    hexadecimal digits an entry: 8 of the gram's hash, 8 of its position.
    Equal texts have equal fingerprints. A NULL text counts as empty; rows
    with NULL or repeated ids are treated like others; columns that are not
    named are not read.
    """
    rows = docs.select(F.col(id_col).cast("long"), *keep, text_col, *compare)
    schema = [*(f"`{name}` {kind}" for name, kind in rows.dtypes[:1 + len(keep)]), "n_chars long", "fingerprint string", *(f"`{c}_fingerprint` string" for c in compare),
              *(f"`near_{c}` double" for c in compare)]
    return rows.mapInArrow(partial(_rows, params=params, kept=len(keep)), ", ".join(schema))
