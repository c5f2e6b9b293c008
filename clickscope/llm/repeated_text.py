"""Removal of long repeated passages: prefix doubling over the positions where a repeat can begin.

A suffix array sorts all positions by what follows them. To find repeats of
``length`` bytes it is enough to rank positions by their next ``length``
bytes, and prefix doubling gets there by sorting pairs of ranks of shorter
prefixes, dropping positions as soon as their rank is unique. Here hashes of
short prefixes stand for the first ranks, and the first sort takes one
position for a run of neighbours:

1. Every string of ``length`` bytes names its anchor, the grams' smallest hash
   inside it. Equal strings name the same anchor, so a string whose anchor
   gram is unique is unique too. Neighbouring strings mostly share an anchor
   and travel as one run. Runs are sorted by (gram, bytes of the whole run).
2. A run equal to an earlier one is repeated as a whole. Where an anchor gram
   has several different runs, their single strings are sorted in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.text import blocks, mix, piece_hashes, prefix_hashes
from clickscope.runtime import fresh_dir, keyed_rows

_GRAM_BITS = 40
_NO_ID = -(1 << 63)


@dataclass(frozen=True)
class RepeatParams:
    """Bytes of a repeat and of an anchor gram, and the bits of the filter of grams with several runs.

    The filter has a fixed size. It only saves work: grams that it lets
    through by mistake cost a few more rows to sort.
    """

    length: int = 100
    gram: int = 32
    filter_bits: int = 27

    @property
    def count_bits(self) -> int:
        """Bits that hold the number of strings in a run."""
        return (self.length - self.gram).bit_length()


@dataclass
class _Runs:
    """Runs of neighbouring strings with one anchor: text, start, number of strings, gram and hash of the run's bytes."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    span: np.ndarray


def _runs(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray, params: RepeatParams) -> _Runs:
    strings = len(data) - params.length + 1
    if strings <= 0:
        return _Runs(*(np.empty(0, np.int64) for _ in range(5)))
    at = np.arange(len(data) - params.gram + 1)
    grams = piece_hashes(prefix, at, at + params.gram)
    bits = np.uint64(len(data).bit_length())
    least, width, window = (grams >> bits << bits) | at.astype(np.uint64), 1, params.length - params.gram + 1
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:strings], least[window - width:][:strings])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:strings]
    whole = at[:strings] + params.length <= offsets[text + 1]
    same = np.zeros(strings + 1, bool)
    same[1:-1] = whole[1:] & whole[:-1] & (anchor[1:] == anchor[:-1])
    first, last = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:])
    span = piece_hashes(prefix, first, last + params.length)
    span = mix(span + ((anchor[first] - first).astype(np.uint64) << np.uint64(32)) + (last - first).astype(np.uint64))
    return _Runs(text[first], first - offsets[text[first]], last - first + 1,
                 (grams[anchor[first]] >> np.uint64(64 - _GRAM_BITS)).view(np.int64), span.view(np.int64))


def _merged(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated stretches as (id, start, end), overlapping ones joined."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    end = np.maximum.reduceat(end, first) if len(first) else end
    return ids[first], start[first], end


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f"c{k}" for k in range(len(columns))])


def _later(keys: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have an earlier one with the same key in this batch."""
    order = np.lexsort((start, ids, keys))
    out = np.zeros(len(keys), bool)
    k, i, s = keys[order], ids[order], start[order]
    out[order[1:]] = k[1:] == k[:-1]
    return out


def _spread(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of a place, which sends settled stretches to all tasks alike."""
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))


def _scan_runs(batches: Iterator[pa.RecordBatch], params: RepeatParams) -> Iterator[pa.RecordBatch]:
    """Rows (gram, span, id, place) of each batch's runs; place holds the start and, in its low bits, the strings after the first.

    What repeats an earlier place of the same batch is settled at once, so a
    passage that a third of all texts share gives one row a batch to sort.
    Settled stretches are rows with a negative gram, whose span is their end.
    """
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        found = []
        for first, data, offsets in blocks(batch.column(1)):
            runs = _runs(data, offsets, prefix_hashes(data), params)
            found.append((runs.gram, runs.span, doc_ids[first + runs.text], runs.start, runs.count))
        if not found:
            continue
        gram, span, ids, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
        later = _later(span, ids, start)
        new = ~later
        yield _rows(gram[new], span[new], ids[new], (start[new] << params.count_bits) + count[new] - 1)
        ids, start, end = _merged(ids[later], start[later], start[later] + count[later] - 1 + params.length)
        yield _rows(-1 - (_spread(ids, start) >> np.uint64(64 - _GRAM_BITS)).view(np.int64), end, ids, start << params.count_bits)


def _scan_strings(batches: Iterator[pa.RecordBatch], params: RepeatParams, several: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (hash, id, place) of the single strings whose gram is in the filter ``several``.

    Hashes are odd. As in :func:`_scan_runs`, what repeats in the same batch is
    settled: a stretch has an even hash, and its place holds the start and, in
    the low 32 bits, the end.
    """
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        found = []
        for first, data, offsets in blocks(batch.column(1)):
            prefix = prefix_hashes(data)
            runs = _runs(data, offsets, prefix, params)
            slot = mix(runs.gram.view(np.uint64)) & np.uint64((1 << params.filter_bits) - 1)
            use = np.flatnonzero(several[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1))
            use = use[~_later(runs.span[use], doc_ids[first + runs.text[use]], runs.start[use])]
            count = runs.count[use]
            step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(runs.start[use], count) + step
            at = start + np.repeat(offsets[runs.text[use]], count)
            found.append((piece_hashes(prefix, at, at + params.length).view(np.int64) | 1, np.repeat(doc_ids[first + runs.text[use]], count), start))
        if not found:
            continue
        key, ids, start = (np.concatenate(c) for c in zip(*found, strict=True))
        later = _later(key, ids, start)
        yield _rows(key[~later], ids[~later], start[~later])
        ids, start, end = _merged(ids[later], start[later], start[later] + params.length)
        yield _rows(_spread(ids, start).view(np.int64) & ~1, ids, (start << 32) + end)


def _filter_of(grams: DataFrame, bits: int) -> np.ndarray:
    """A bit for each gram's slot; bits combine on the executors."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = mix(batch.column(0).to_numpy().view(np.uint64)) & np.uint64((1 << bits) - 1)
            yield _rows((slot >> np.uint64(6)).view(np.int64), (np.uint64(1) << (slot & np.uint64(63))).view(np.int64))

    found = grams.mapInArrow(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return out


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    """Rows (id, others, text, stretches) without the stretches."""
    for whole in batches:
        for first in range(0, len(whole), 1000):
            out = []
            for text, stretches in zip(whole.column(2).slice(first, 1000).to_pylist(), whole.column(3).slice(first, 1000).to_pylist(), strict=True):
                data = (text or "").encode()
                kept, at, removed, spans = [], 0, 0, 0
                for start, end in _joined(stretches or [], len(data)):
                    removed, spans = removed + end - start, spans + 1
                    if as_text:  # characters cut in two go whole
                        while start > at and data[start] & 0xC0 == 0x80:
                            start -= 1
                        while end < len(data) and data[end] & 0xC0 == 0x80:
                            end += 1
                    kept.append(data[at:start])
                    at = end
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode() if as_text and text is not None else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([*(c.slice(first, 1000) for c in whole.columns[:2]), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["id", "others", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _joined(stretches: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of the stretches (start above, end in the low 32 bits), which may overlap or touch."""
    now: tuple[int, int] | None = None
    for stretch in sorted(stretches):
        start, end = stretch >> 32, min(stretch & 0xFFFFFFFF, size)
        if now and start <= now[1]:
            now = now[0], max(now[1], end)
        elif start < end:
            if now:
                yield now
            now = start, end
    if now:
        yield now


def remove_repeats(docs: DataFrame, params: RepeatParams = RepeatParams(), as_text: bool = True, id_col: str = "doc_id",
                   text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``params.length`` bytes that also begins earlier.

    Earlier is a smaller id, or the same text at an earlier start; strings are
    compared as they stand in the input and never cross texts. Every row is a
    text of its own: rows with equal ids come one after the other, so the
    first of equal rows keeps its text. Returns
    ``id_col``, the columns named in ``keep``, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, with ``as_text``, kept: the remaining text, where a
    character of which only some bytes repeat goes whole (kept_sha256 is then
    that of ``kept``).

    A NULL text counts as empty and stays NULL. A NULL id comes before all
    others. Other columns are not read.
    """
    spark = docs.sparkSession
    own_id = F.col(id_col).cast("long")
    rows = keyed_rows(docs.select(F.coalesce(own_id, F.lit(_NO_ID)).alias("own_id"), F.struct(own_id.alias("_"), *keep).alias("others"),
                                  F.col(text_col).alias("text")), "own_id", "text", "id")
    texts = rows.select("id", "text")  # from here on, id is the row's key

    in_gram = Window.partitionBy("gram").orderBy("span", "id", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_span = Window.partitionBy("gram", "span").orderBy("id", "place")
    start, more = F.shiftright("place", params.count_bits), F.col("place").bitwiseAND((1 << params.count_bits) - 1)
    end = F.when(F.col("gram") < 0, F.col("span")).otherwise(start + more + params.length)

    def stretch(first: Column, last: Column) -> Column:
        """Start and end in one number: a text can have very many stretches."""
        return F.shiftleft(first, 32) + last

    # Stored rows hold a repeated stretch, or a gram with several runs, and nothing else.
    table, repeats = fresh_dir(spark, "repeated-runs"), F.expr("rank > 1 OR gram < 0")
    texts.mapInArrow(partial(_scan_runs, params=params), "gram long, span long, id long, place long").withColumn(
        "several", F.min("span").over(in_gram) != F.max("span").over(in_gram)).withColumn(
        "rank", F.row_number().over(in_span)).where(F.col("several") | repeats).select(
        F.when(~repeats, F.col("gram")).alias("gram"), F.when(repeats, F.col("id")).alias("id"),
        F.when(repeats, stretch(start, end)).alias("stretch")).write.option("compression", "zstd").parquet(table)
    runs = spark.read.schema("gram long, id long, stretch long").parquet(table)
    several = _filter_of(runs.where("gram IS NOT NULL").select("gram"), params.filter_bits)
    in_string = Window.partitionBy("hash").orderBy("id", "place")
    strings = texts.mapInArrow(partial(_scan_strings, params=params, several=several), "hash long, id long, place long").withColumn(
        "rank", F.row_number().over(in_string)).where("rank > 1 OR hash % 2 = 0")
    found = runs.where("stretch IS NOT NULL").select("id", "stretch").union(strings.select("id", F.when(
        F.col("hash") % 2 == 0, F.col("place")).otherwise(stretch(F.col("place"), F.col("place") + params.length)).alias("stretch")))
    repeated = found.groupBy("id").agg(F.collect_list("stretch").alias("stretches"))
    others = rows.schema["others"].dataType.simpleString()
    out = rows.join(repeated, "id", "left").select("id", "others", "text", "stretches").mapInArrow(
        partial(_cut, as_text=as_text),
        f"id long, others {others}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    return out.select(F.col("others")["_"].alias(id_col), *(F.col("others")[name].alias(name) for name in keep),
                      "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if as_text else []))
