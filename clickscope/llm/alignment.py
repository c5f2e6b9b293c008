"""How two tokenizers cut the same texts: aligned groups of their tokens, and how common each pairing is.

Each distinct text is encoded and aligned once, however many documents hold
it. Both tokenizers end a token before every space that follows a word, so
words are aligned alone, and each distinct word once a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.tokens import Units, Vocabulary, byte_level, encode_units, piece_model, pieces, ragged, tokenizer_json
from clickscope.runtime import fresh_dir

COMMON_PAIRS = 1 << 16
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = "text_key string, copies long, " + ", ".join(f"{m} long" for m in MEASURES) + (
    ", groups_sha256 string, pairs array<long>, times array<long>")


def _joined(parts: pa.Array, bounds: np.ndarray, mark: str) -> pa.Array:
    """Strings of each run of ``parts``, joined by ``mark``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), mark)


def _numbered(groups: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids with their counts, end to end, and the groups' bounds."""
    span = int(ids.max(initial=0)) + 1
    codes, count = np.unique(groups * span + ids, return_counts=True)
    return codes % span, count, np.searchsorted(codes // span, np.arange(n + 1))


class Aligner:
    """Aligns texts word by word, remembering the words of one task."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.units = Units(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.faithful = np.empty(0, bool)
        self.measures = np.empty((0, len(MEASURES)), np.int64)
        self.text = pa.array([], pa.string())
        self.first, self.count, self.pairs, self.times = (np.empty(0, np.int64) for _ in range(4))

    def _faithful(self, units: list[bytes], vocabulary: Vocabulary, ids: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Which units' tokens spell exactly their bytes."""
        spelled = vocabulary.spelled(ids).tobytes()
        if spelled == b"".join(units):
            return np.ones(len(units), bool)
        ends = np.concatenate(([0], np.cumsum(vocabulary.size[ids])))[np.concatenate(([0], np.cumsum(count)))].tolist()
        return np.array([spelled[ends[k]:ends[k + 1]] == unit for k, unit in enumerate(units)], bool)

    def _learn(self, units: list[bytes]) -> None:
        found = [(v, *encode_units(v, units)) for v in (self.a, self.b)]
        good = np.logical_and(*(self._faithful(units, *own) for own in found))
        ids, ends, unit_ends = [], [], None
        for vocabulary, own, count in found:
            own = own[np.repeat(good, count)]
            ids.append(own)
            ends.append(np.cumsum(vocabulary.size[own]))
        size = np.array([len(u) for u in units], np.int64) * good
        unit_ends = np.cumsum(size)
        cuts = np.intersect1d(*ends, assume_unique=True)  # where tokens of both end
        n = len(cuts)
        groups = [np.searchsorted(cuts, e) for e in ends]
        bounds = [np.searchsorted(g, np.arange(n + 1)) for g in groups]
        in_unit = np.searchsorted(cuts, np.concatenate(([0], unit_ends)), "right")  # groups before each unit
        links = np.diff(bounds[0]) * np.diff(bounds[1])
        sums = [np.concatenate(([0], c))[in_unit] for c in (bounds[0][1:], bounds[1][1:], np.arange(1, n + 1), np.cumsum(links))]
        self.faithful = np.concatenate((self.faithful, good))
        self.measures = np.concatenate((self.measures, np.stack([np.diff(s) for s in sums], 1)))
        spelled = [_joined(pa.array(own).cast(pa.string()), cut, ",") for own, cut in zip(ids, bounds, strict=True)]
        text = _joined(pc.binary_join_element_wise(*spelled, "|"), in_unit, ";")
        self.text = pa.concat_arrays([self.text, text])
        # Pairs of ids: each group's distinct ids of A with all its distinct ids of B.
        (a, a_count, a_cut), (b, b_count, b_cut) = (_numbered(g, own, n) for g, own in zip(groups, ids, strict=True))
        partners = np.repeat(np.diff(b_cut), np.diff(a_cut))
        at = ragged(np.repeat(b_cut[:-1], np.diff(a_cut)), partners)
        made = np.concatenate(([0], np.cumsum(np.diff(a_cut) * np.diff(b_cut))))[in_unit]
        self.first = np.concatenate((self.first, len(self.pairs) + made[:-1]))
        self.count = np.concatenate((self.count, np.diff(made)))
        self.pairs = np.concatenate((self.pairs, np.repeat(a, partners) * len(self.b.size) + b[at]))
        self.times = np.concatenate((self.times, np.repeat(a_count, partners) * b_count[at]))

    def align(self, texts: pa.Array) -> Iterator[tuple[int, list[pa.Array]]]:
        """(first row, columns after ``copies``) for runs of texts."""
        span = len(self.a.size) * len(self.b.size)
        for first, numbers, bounds in self.units.of(texts, lead=b" "):
            n = len(bounds) - 1
            full = np.array([bool(t) for t in pc.greater(pc.binary_length(texts.slice(first, n)), 0).to_pylist()], bool)
            strange = np.concatenate(([0], np.cumsum(~self.faithful[numbers])))[bounds]
            good = full & (np.diff(strange) == 0)
            sums = np.diff(np.concatenate((np.zeros((1, len(MEASURES)), np.int64), np.cumsum(self.measures[numbers], 0)))[bounds], axis=0)
            sums *= good[:, None]
            groups = _joined(self.text.take(pa.array(numbers)), bounds, ";").to_pylist()
            digest = [hashlib.sha256(g.encode()).hexdigest() if ok else "" for g, ok in zip(groups, good, strict=True)]
            numbers, row = numbers[np.repeat(good, np.diff(bounds))], np.repeat(np.arange(n), np.diff(bounds) * good)
            at = ragged(self.first[numbers], self.count[numbers])
            codes = np.repeat(row, self.count[numbers]) * span + self.pairs[at]
            order = np.argsort(codes)
            codes = codes[order]
            new = np.flatnonzero(np.diff(codes, prepend=-1))
            times = np.add.reduceat(self.times[at][order], new) if len(new) else codes
            cuts = pa.array(np.searchsorted(codes[new], np.arange(n + 1) * span), pa.int32())
            yield first, [*(pa.array(s) for s in sums.T), pa.array(digest, pa.string()),
                          pa.ListArray.from_arrays(cuts, pa.array(codes[new] % span)), pa.ListArray.from_arrays(cuts, pa.array(times))]


def _aligned(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(byte_level(definition, spell_special=True), pieces(model))
    names = ["text_key", "copies", *MEASURES, "groups_sha256", "pairs", "times"]
    for batch in batches:
        for first, columns in aligner.align(batch.column(2)):
            rows = batch.slice(first, len(columns[0]))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *columns], names)


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, piece_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Compare how a byte-level BPE (A) and a piece BPE (B) cut each document.

    Both encode the text with a space before it; special tokens' strings are
    plain text. Byte offsets where tokens of both end cut them into groups,
    and every token of A is linked with all tokens of B in its group. A pair
    of ids counts once for each document that holds it linked. Returns one row
    per document: ``id_col``, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose count is the highest of their A id), count_sum (the counts of
    all links, added up) and groups_sha256 of the groups written as
    ``a1,a2|b1;a3|b2``.

    Texts are shuffled whole, so equal ones meet and are aligned once, and
    their pairs count as often as they have copies. A NULL or empty text, or
    one that its tokens do not spell byte for byte, has no tokens: zeros and
    an empty groups_sha256. Rows with NULL or repeated ids are separate
    documents. Only the two named columns are read; an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.sha2("text", 256).alias("text_key")
    folder = fresh_dir(spark, "aligned-texts")
    definition, model = tokenizer_json(tokenizer), piece_model(piece_file)
    rows.groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text").mapInArrow(
        partial(_aligned, definition=definition, model=model), _ALIGNED).withColumn("text_id", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema(f"{_ALIGNED}, text_id long").parquet(f"{folder}/texts")

    counts = texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("held"))
    # An id of A has at most as many partners as B has ids.
    of_a = Window.partitionBy(F.expr(f"pair div {len(pieces(model).size)}"))
    counts.select("pair", "held", (F.col("held") == F.max("held").over(of_a)).cast("long").alias("best")).write.parquet(f"{folder}/pairs")
    counts = spark.read.schema("pair long, held long, best long").parquet(f"{folder}/pairs")
    # The commonest pairs, a fixed number, go to every task and settle nearly all links; only the others are shuffled.
    common = F.broadcast(counts.orderBy(F.desc("held"), "pair").limit(COMMON_PAIRS))
    links = texts.select("text_id", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    measures = F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")
    settled = links.join(common, "pair").groupBy("text_id").agg(*measures)
    others = links.join(common.select("pair"), "pair", "left_anti").join(counts, "pair").groupBy("text_id").agg(*measures)
    sums = settled.union(others).groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measured = texts.drop("pairs", "times", "copies").join(sums, "text_id", "left")
    return rows.select("id", key).join(measured, "text_key").select(
        F.col("id").alias(id_col), *MEASURES, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
