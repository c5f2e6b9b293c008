"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.components import connected_components
from clickscope.llm.text import blocks, mix, shingle_sets
from clickscope.runtime import fresh_dir

# Members of a band that one task compares with as many others.
BLOCK_MEMBERS = 512

_SKETCH = "id long, n_shingles long, print_low long, print_high long, signature binary, bands array<long>"


@dataclass(frozen=True)
class NearDupParams:
    """What counts as near, and how sure the search is.

    A pair is linked when ``100 * intersection >= percent * union`` over its
    documents' sets of ``shingle_words``-word shingles. A pair exactly at 80 %
    shares none of the 32 bands of 5 hashes with a chance of 3 in a million,
    and is pruned by its signature with a chance below ``miss``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    miss: float = 1e-6

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def least_matches(n: int, similarity: float, miss: float) -> int:
    """Fewest of ``n`` equal hashes at which a pair may still be similar.

    Under a uniform prior the similarity's posterior after m of n matches is
    Beta(m + 1, n - m + 1); the chance that it reaches ``similarity`` equals
    the chance of at most m successes in n + 1 draws.
    """
    tail = 0.0
    for m in range(n + 1):
        tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if tail >= miss:
            return m
    return n


def _sketches(batches: Iterator[pa.RecordBatch], params: NearDupParams) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, 2 * params.hashes + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    factors[0] |= np.uint32(1)
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            sets = shingle_sets(data, offsets, params.shingle_words)
            signature = np.zeros((len(sets), params.hashes), np.uint32)
            prints = np.zeros((len(sets), 2), np.uint64)
            for i, one in enumerate(sets):
                if len(one):
                    prints[i] = mix(one).sum(), mix(~one).sum()
                    x = (one >> np.uint64(32)).astype(np.uint32)
                    signature[i] = np.min([(x[a:a + 4096] * factors[0] + factors[1]).min(1) for a in range(0, len(x), 4096)], 0)
            band = np.zeros((len(sets), params.bands), np.uint64)
            for row in range(params.band_rows):
                band = mix(band * np.uint64(31) + signature[:, row::params.band_rows])
            band = mix(band + np.arange(params.bands, dtype=np.uint64))
            # Of each minimum the low byte is kept: the high ones are nearly all 0 in long texts.
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, params.bands, dtype=np.int32), band.view(np.int64).ravel()),
            ], ["id", "n_shingles", "print_low", "print_high", "signature", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            sets = shingle_sets(data, offsets, size)
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(bounds, values)], ["id", "shingles"])


def _similar(left: np.ndarray, right: np.ndarray, params: NearDupParams) -> np.ndarray:
    """Indices of the row pairs whose signatures, compared step by step, leave a similar pair possible."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for a in range(0, params.hashes, params.step):
        b = min(a + params.step, params.hashes)
        matches[alive] += (left[alive, a:b] == right[alive, a:b]).sum(1)
        alive = alive[matches[alive] >= least_matches(b, params.percent / 100, params.miss)]
    return alive


def _signatures(column: pa.Array, params: NearDupParams) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), params.hashes)


def _possible(batches: Iterator[pa.RecordBatch], params: NearDupParams) -> Iterator[pa.RecordBatch]:
    """Prune (a, b, signature of a, signature of b) rows to the pairs that may be similar."""
    for batch in batches:
        alive = _similar(_signatures(batch.column(2), params), _signatures(batch.column(3), params), params)
        yield batch.select([0, 1]).take(pa.array(alive))


def _links_in_block(block: pa.Table, params: NearDupParams) -> pa.Table:
    """Compare a block's askers with its targets; one confirmed link for each asker and other component."""
    asks, at_home, ids, parts, sizes = (block[k].to_numpy() for k in ("asks", "at_home", "id", "component", "n_shingles"))
    signatures = _signatures(block["signature"], params)
    sets = block["shingles"].combine_chunks()
    values, bounds = sets.values.to_numpy().view(np.uint64), sets.offsets.to_numpy()
    slots = (values & np.uint64((1 << 18) - 1)).astype(np.int64)
    taken, targets, links = np.zeros(1 << 18, bool), np.flatnonzero(~asks), []
    for one in np.flatnonzero(asks):
        # Two askers meet from both sides; the smaller id reports the pair.
        near = targets[(parts[targets] != parts[one]) & (at_home[targets] | (ids[targets] > ids[one]))]
        near = near[_similar(np.broadcast_to(signatures[one], (len(near), params.hashes)), signatures[near], params)]
        if not len(near):
            continue
        own = slice(bounds[one], bounds[one + 1])
        taken[slots[own]] = True
        most = np.add.reduceat(taken[slots], bounds[:-1], dtype=np.int64)[near]  # never too small: equal shingles share a slot
        taken[slots[own]] = False
        near = near[most * 100 >= (sizes[near] + sizes[one] - most) * params.percent]
        linked: set[int] = set()
        for other in near:
            if parts[other] not in linked:
                shared = len(np.intersect1d(values[own], values[bounds[other]:bounds[other + 1]], assume_unique=True))
                if shared * 100 >= (sizes[other] + sizes[one] - shared) * params.percent:
                    linked.add(parts[other])
                    links.append((ids[one], ids[other]))
    return pa.table(np.array(links, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("src", pa.int64()), ("dst", pa.int64())]))


def _sets_of(ids: DataFrame, source: DataFrame, params: NearDupParams) -> DataFrame:
    return source.join(ids.distinct(), "id").dropDuplicates(["id"]).mapInArrow(
        partial(_sets, size=params.shingle_words), "id long, shingles array<long>")


def _exact_links(pairs: DataFrame, source: DataFrame, params: NearDupParams) -> DataFrame:
    """The (a, b) pairs whose whole shingle sets are similar enough, as edges (src, dst)."""
    sets = _sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), source, params)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    shared = both.select("a", "b", (F.size("left") + F.size("right")).cast("long").alias("total"),
                         F.size(F.array_intersect("left", "right")).cast("long").alias("shared"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * params.percent).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicates(docs: DataFrame, params: NearDupParams = NearDupParams(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents and choose one to keep of each group.

    Returns one row per document: ``id_col``, n_shingles (size of its shingle
    set), component_id (smallest id reachable over links, itself included) and
    kept (whether that is its own id).

    Documents with equal sets are one class, represented by its smallest id,
    so copies are never compared. Representatives that share a band are first
    compared with its center, the member that meets most others over all
    bands: of a text and its edited copies, that is the text. Where a band
    still holds several components, everything outside the center's component
    is compared with all of the band's members, in blocks, so no banded pair
    of different components is left out. Signatures only prune; every link is confirmed on
    the whole sets.

    A NULL or empty text, or one without words, has no shingles and is linked
    with nothing. Rows with a NULL id get a NULL component and are kept. Rows
    that repeat an id each follow their own text. Only the two named columns
    are read, so other columns cannot clash.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = fresh_dir(spark, "near-dup-sketches")
    source.mapInArrow(partial(_sketches, params=params), _SKETCH).write.parquet(table)
    sketches = spark.read.parquet(table)
    prints = ["print_low", "print_high"]
    classes = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*prints).agg(F.min("id").alias("class_id"))
    chosen = sketches.join(classes, prints).where("id = class_id").dropDuplicates(["id"]).select(
        "id", "n_shingles", "signature", "bands")

    rows = chosen.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = rows.join(shared, "band").checkpoint()
    meetings = banded.groupBy("id").agg(F.sum("members").alias("meetings"))
    centers = banded.join(meetings, "id").groupBy("band").agg(F.max(F.struct("meetings", "id"))["id"].alias("center"))
    banded = banded.join(centers, "band").checkpoint()
    signature = chosen.select("id", "signature")
    pairs = banded.where("id != center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    possible = pairs.join(signature.toDF("a", "left"), "a").join(signature.toDF("b", "right"), "b").select(
        "a", "b", "left", "right").mapInArrow(partial(_possible, params=params), "a long, b long").checkpoint()
    links = _exact_links(possible, source, params)
    parts = connected_components(links).checkpoint()

    more = _missed_links(banded, parts, chosen.drop("bands"), source, params)
    parts = connected_components(parts.toDF("src", "dst").union(more))
    named = classes.join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
    return sketches.join(named, prints, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _missed_links(banded: DataFrame, parts: DataFrame, chosen: DataFrame, source: DataFrame,
                  params: NearDupParams) -> DataFrame:
    """Links (src, dst) between documents that share a band but lie in different components so far."""
    component = parts.withColumnRenamed("node", "id")
    members = banded.where("members > 2").join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    home = members.where("id = center").select("band", F.col("component").alias("home"))
    members = members.join(home, "band").withColumn("at_home", F.col("component") == F.col("home"))
    # Blocks of the band's members and of those outside its center's component.
    blocks_of = members.groupBy("band").agg(
        F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("target_blocks"),
        F.ceil(F.count_if(~F.col("at_home")) / BLOCK_MEMBERS).cast("int").alias("asker_blocks")).where("asker_blocks > 0")
    members = members.join(blocks_of, "band").drop("members", "center", "home").checkpoint()
    members = members.join(chosen, "id").join(_sets_of(members.select("id"), source, params), "id")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    fields = ["at_home", "id", "component", "n_shingles", "signature", "shingles"]
    askers = members.where(~F.col("at_home")).select(
        "band", own("asker_blocks").alias("q"), each("target_blocks").alias("t"), F.lit(True).alias("asks"), *fields)
    targets = members.select(
        "band", each("asker_blocks").alias("q"), own("target_blocks").alias("t"), F.lit(False).alias("asks"), *fields)
    return askers.unionByName(targets).groupBy("band", "q", "t").applyInArrow(
        lambda block: _links_in_block(block, params), "src long, dst long")
