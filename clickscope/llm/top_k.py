"""Exact highest inner products by refining histograms of all scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096
QUERIES = 512  # of a block
CANDIDATES = 2048
PARTS = 64  # groups of candidate blocks that a query block visits

_BLOCK = "ids binary, vectors binary, lows binary, highs binary"


def _pack(batches: Iterator[pa.RecordBatch], rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector, low, high) as blocks of numbers."""
    for whole in batches:
        for first in range(0, len(whole), rows):
            batch = whole.slice(first, rows)
            matrix = np.zeros((len(batch), size), np.float64)
            for row, vector in zip(matrix, batch.column(1), strict=True):
                row[:len(vector)] = vector.values.to_numpy()
            numbers = [batch.column(k).to_numpy().astype(np.int64).tobytes() for k in (0, 2, 3)]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (numbers[0], matrix.tobytes(), *numbers[1:])],
                                             ["ids", "vectors", "lows", "highs"])


def _scored(batches: Iterator[pa.RecordBatch], size: int, pick: Callable) -> Iterator[pa.RecordBatch]:
    """Score each pair of blocks and let ``pick`` choose from a query's row of scores."""
    for batch in batches:
        for pair in batch.to_pylist():
            query_ids, lows, highs, ids = (np.frombuffer(pair[k], np.int64) for k in ("ids", "lows", "highs", "other_ids"))
            scores = np.frombuffer(pair["vectors"]).reshape(-1, size) @ np.frombuffer(pair["other_vectors"]).reshape(-1, size).T
            found = [np.empty((3, 0), np.int64)]
            for query, low, high, row in zip(query_ids, lows, highs, scores, strict=True):
                use = np.flatnonzero((row >= low) & (row < high) & (ids != query))
                a, b = pick(row[use].astype(np.int64), ids[use], low, high)
                found.append(np.stack([np.full(len(a), query), a, b]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], ["query_id", "a", "b"])


def _histogram(scores: np.ndarray, ids: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the upper bins that hold this block's k highest scores; lower bins cannot hold the k-th of all."""
    if len(scores) > k:
        scores = scores[scores >= np.partition(scores, len(scores) - k)[len(scores) - k]]
    return np.unique((scores - low) // _width(high - low), return_counts=True)


def _best(scores: np.ndarray, ids: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _width(span: int) -> int:
    return max(1, -(-int(span) // BINS))


def top_inner_products(rows: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``queries`` holds.

    Components count as floor(scale * x). Returns query_id, rank (from 1),
    ``id_col`` and score; a query's own id is no candidate, and ties go to the
    smaller id. With fewer candidates than ``k``, all are returned.

    Queries meet all candidates in blocks of vectors. First the blocks count
    scores in coarse bins, which locates each query's k-th highest score in
    one bin; that bin is split again until it is one score wide. Then only
    scores from there on are kept, at most ``k`` of a block.

    Vectors that are NULL or hold a NULL or non-finite component, and rows
    with a NULL id, take no part. Shorter vectors are filled with zeros. Of
    rows that repeat a query's id, the smallest vector asks; as candidates all
    count. Scores must stay below 2**53. Other columns are not read.
    """
    usable = F.col(id_col).isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = rows.select(id_col, F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")).where(usable).select(
        F.col(id_col).cast("long").alias("id"), "asks", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    size, reach = vectors.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    size, reach = size or 1, int(reach or 0) + 1
    zero = F.lit(0).cast("long")
    others = vectors.select("id", "vector", zero.alias("low"), zero.alias("high")).mapInArrow(
        partial(_pack, rows=CANDIDATES, size=size), _BLOCK).select(
            F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors")).withColumn("part", F.pmod(F.xxhash64("other_ids"), F.lit(PARTS)))
    asking = vectors.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    # By the Cauchy-Schwarz inequality no score lies outside (-reach, reach).
    state = asking.select("id", F.lit(-reach).cast("long").alias("low"), F.lit(reach).cast("long").alias("high"), F.lit(k).cast("long").alias("need"))

    def scored(bounds: DataFrame, pick: Callable) -> DataFrame:
        blocks = asking.join(bounds, "id").select("id", "vector", "low", "high").mapInArrow(
            partial(_pack, rows=QUERIES, size=size), _BLOCK).withColumn("part", F.explode(F.sequence(zero, F.lit(PARTS - 1).cast("long"))))
        return blocks.join(others, "part").drop("part").mapInArrow(
            partial(_scored, size=size, pick=pick), "query_id long, a long, b long")

    span = 2 * reach
    while span > 1:
        width = _width(span)
        above = Window.partitionBy("id").orderBy(F.desc("bin"))
        bins = scored(state, partial(_histogram, k=k)).groupBy(F.col("query_id").alias("id"), F.col("a").alias("bin")).agg(F.sum("b").alias("n"))
        # The bin of the k-th score, or the lowest bin if there are fewer.
        state = bins.withColumn("upto", F.sum("n").over(above)).join(state, "id").where(F.col("upto") - F.col("n") < F.col("need")).groupBy("id").agg(
            F.min_by(F.struct((F.col("low") + F.col("bin") * width).alias("low"), (F.col("need") - F.col("upto") + F.col("n")).alias("need")), "bin").alias("at")
        ).select("id", "at.low", (F.col("at.low") + width).alias("high"), "at.need").checkpoint()
        span = width
    best = scored(state.withColumn("high", F.lit(reach).cast("long")), partial(_best, k=k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("a"), "b"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("b").alias(id_col), F.col("a").alias("score"))
