"""Mixing document sources to target shares of words, met to the word where lengths allow."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.runtime import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEARCH_WORDS = 20_000  # most of a budget that is left to the exact search
LEAST_SEARCH_WORDS = 1_000  # part of every budget that is kept for it
_PLACES = 1 << 30


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets, left, still = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while still:
        weight = sum(weights[i] for i in still)
        full = {i for i in still if left * weights[i] / weight > most * sizes[i]}
        for i in full or still:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        left -= sum(targets[i] for i in full)
        still = still - full if full else set()
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` as nearly as possible from below.

    Every length first gives its share of all but the last words, then longer documents
    fill up to ``SEARCH_WORDS`` of the budget's end. That rest is a bounded
    knapsack: a bit set of reachable sums grows by powers of two of each
    length's spare documents until it holds the rest.
    """
    total = int((lengths * counts).sum())
    share = max(budget - LEAST_SEARCH_WORDS, 0)
    take = np.array([int(n) * share // total if total else 0 for n in counts], np.int64)
    left = budget - int((lengths * take).sum())
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0]
    for i in order:
        if left > SEARCH_WORDS:
            more = min(int(counts[i] - take[i]), -(-(left - SEARCH_WORDS) // int(lengths[i])), left // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in order:
        spare, part = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while spare and not reach >> left & 1:
            part = min(part, spare)
            steps.append((i, part, reach))
            reach |= reach << (part * int(lengths[i])) & mask
            spare, part = spare - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def _fitter(budgets: dict[str, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        return rows.assign(take=fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), budgets[rows["key"].iloc[0]]))[["key", "size", "take"]]
    return fit


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 42, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix in which sources have target shares of the words.

    Sources in code-point order (NULL last) weigh ``weights``, repeating, and
    share the corpus's words; a source gives at most three times its own.
    Returns ``id_col``, size (words), source_size, target (both of its
    source), taken (words the mix takes from it) and copies (taken / size).

    A source is taken whole as often as its target allows. For the rest,
    documents are counted by exact length, the count to take of each length is
    fitted to the budget, and documents of that length are chosen in an order
    given by ``seed`` and id. Large groups of equal length are ordered in
    parts, so no task sorts a whole group.

    A NULL or empty text has size 0 and is taken 0 times. Rows with a NULL id
    take part; repeated ids are separate documents. Only the three named
    columns are read. The driver holds one row a source.
    """
    shared_dir(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("z"))  # "z" stands for NULL and sorts last
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(_PLACES))
    sized = docs.select(F.col(id_col).alias("id"), key.alias("key"), place.alias("place"), F.coalesce(
        F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    lengths = sized.groupBy("key", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = sorted(lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")), F.max("n")).collect())
    sizes = [row[1] for row in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    passes = [min(MOST_REPEATS, int(t // s)) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    budgets = {row[0]: min(round(t) - p * s, (MOST_REPEATS - p) * s) for row, t, p, s in zip(sources, targets, passes, sizes, strict=True)}
    table = docs.sparkSession.createDataFrame(
        [(row[0], s, t, p) for row, s, t, p in zip(sources, sizes, targets, passes, strict=True)],
        "key string, source_size long, target double, passes int")
    takes = lengths.groupBy("key").applyInPandas(_fitter(budgets), "key string, size long, take long")

    parts = math.isqrt(max((row[2] for row in sources), default=1)) + 1
    group = ["key", "size", "part"]
    sized = sized.withColumn("part", F.floor(F.col("place") * parts / _PLACES))
    counted = sized.groupBy(*group).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("key", "size").orderBy("part")) - F.col("n")
    room = counted.select(*group, "n", before.alias("before")).join(takes, ["key", "size"]).select(
        *group, "n", (F.col("take") - F.col("before")).alias("room"))
    rows = sized.join(room, group)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("place", "id"))
    split = rows.where("room > 0 AND room < n").withColumn("extra", (rank <= F.col("room")).cast("int"))
    clear = rows.where("room <= 0 OR room >= n").withColumn("extra", (F.col("room") > 0).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(0)
    return clear.unionByName(split).join(table, "key").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))
