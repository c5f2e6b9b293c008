"""How filters of a corpus interact: what each removes at every place in every order of them.

Documents arrive as a stream, and one of the filters compares them with each
other: it drops texts that a document with a smaller id already has. So a
document that passed may fail once a smaller id arrives, and its count is then
taken back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickscope.llm.text import blocks, piece_hashes, prefix_hashes, words
from clickscope.runtime import fresh_dir

REPEATED = "E"  # the filter that needs the other documents
_NO_ID = (1 << 63) - 1  # documents without an id come last
_PENDING_ROWS = 100_000
_BYTES = np.arange(256)
_BEGINS_CHARACTER = (_BYTES & 0xC0) != 0x80
_IS_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_ODD = np.isin(_BYTES, list(b"#$%&*|"))
_COUNTERS = "part string, failed int, good boolean, toxic boolean, n long"


def text_filters(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Filters that judge a text alone: which of a block's texts fail each."""
    start, end, bounds = words(data, offsets)
    n_words, n = np.diff(bounds), len(offsets) - 1
    # A word is told from the others of its text by all hash bits that the text's number leaves free.
    bits = np.uint64(n.bit_length())
    text = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    marks = np.sort((text << (np.uint64(64) - bits)) | (piece_hashes(prefix_hashes(data), start, end) >> bits))
    new = np.concatenate(([True], marks[1:] != marks[:-1])) if len(marks) else np.empty(0, bool)
    distinct = np.diff(np.concatenate(([0], np.cumsum(new)))[bounds])
    letters, capitals, odd = (np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets]) for table in (_BEGINS_CHARACTER, _IS_CAPITAL, _IS_ODD))
    return {"A": n_words < 200, "B": 100 * distinct < 50 * n_words, "C": 100 * capitals > 2 * letters, "D": odd > 0}


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, part, text) with a digest of the text and a bit for each filter that it fails."""
    for batch in batches:
        for first, data, offsets in blocks(batch.column(2)):
            failed = sum(fails.astype(np.int32) << k for k, fails in enumerate(text_filters(data, offsets).values()))
            rows, view = batch.slice(first, len(offsets) - 1), memoryview(data)
            keys = [hashlib.sha256(view[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(keys, pa.binary()), pa.array(failed, pa.int32())],
                                             ["doc_id", "part", "text_key", "failed"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text_key, failed, part, good, toxic, id) of a task to counts per text, so copies don't travel one by one.

    Only rows with the smallest id of their text keep it; the others are ``later``.
    """
    names = ["text_key", "failed", "part", "good", "toxic", "id", "later"]
    schema = None

    def fold(rows: pa.Table) -> pa.Table:
        least = rows.group_by("text_key").aggregate([("id", "min")])
        rows = rows.join(least, "text_key")
        later = pa.compute.or_(rows["later"], pa.compute.greater(rows["id"], rows["id_min"]))
        rows = rows.set_column(rows.column_names.index("later"), "later", later)
        rows = rows.set_column(rows.column_names.index("id"), "id", pa.compute.if_else(later, _NO_ID, rows["id"]))
        return rows.group_by(names).aggregate([("n", "sum")]).rename_columns([*names, "n"])

    waiting: list[pa.Table] = []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows.append_column("later", pa.array([False] * len(rows), pa.bool_())).append_column("n", pa.array([1] * len(rows), pa.int64()))
        waiting.append(rows.select([*names, "n"]))
        if sum(map(len, waiting)) > _PENDING_ROWS:
            folded = fold(pa.concat_tables(waiting))
            waiting = [folded]
            if len(folded) > _PENDING_ROWS // 2:
                yield from folded.to_batches()
                waiting = []
    if waiting:
        yield from fold(pa.concat_tables(waiting)).to_batches()


def _first_holders(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters when documents arrive whose texts share one state.

    The state keeps each text's smallest id so far and how the documents with
    it were counted, so that they can be counted anew as repeats.
    """
    new = pd.concat([frame.drop(columns="bucket") for frame in frames], ignore_index=True)
    repeats = new[new["later"]]
    rows = new[~new["later"]].drop(columns="later").assign(held=False)
    if state.exists:
        rows = pd.concat([pa.ipc.open_stream(state.get[0]).read_pandas().assign(held=True), rows], ignore_index=True)
    first = rows["id"] == rows.groupby("text_key")["id"].transform("min")
    bit = 1 << (ord(REPEATED) - ord("A"))
    overtaken = rows[rows["held"] & ~first]
    late = pd.concat([repeats, rows[~first]])
    changes = pd.concat([rows[~rows["held"] & first], late.assign(failed=late["failed"] | bit), overtaken.assign(n=-overtaken["n"])])
    holders = pa.Table.from_pandas(rows[first].drop(columns="held"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, holders.schema) as stream:
        stream.write_table(holders)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(["part", "failed", "good", "toxic"], as_index=False)["n"].sum()


def _orders() -> Column:
    """Every place of every order of the filters: its filter's bit and the bits of those before it."""
    names = "ABCD" + REPEATED
    places = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            places.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(places)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, states: int = 200) -> DataFrame:
    """Count what each filter removes, for every order of the filters and every part of the corpus.

    ``docs`` is a stream of documents (doc_id, text, source), read to the end
    of what is there; ``labels`` has their quality and toxic labels. Filters
    A to D are ``text_filters``; E fails a document if a smaller id has the
    same text. Returns one row per part (source), filter_order and step:

    kept (documents left after the step), removed (by it), redundant (failing
    its filter, but removed before), unique_fails (failing its filter only),
    good_lost and toxic_lost (removed here and labelled so) and shapley (what
    the filter removes, added up over all orders).

    The texts seen are kept in ``states`` rows of state by their digest;
    choose as many as leave each a few thousand texts.

    A NULL text is empty, a NULL source the part ''. A document without an id
    comes after all others; equal ids are neither smaller. Rows without a
    label count as neither good nor toxic. Without documents there are no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _judged, "doc_id long, part string, text_key binary, failed int")
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("quality"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, rows["doc_id"] == marks["labelled_id"], "left").select(
        "text_key", "failed", "part", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"))
    counted = rows.mapInArrow(
        _combined, "text_key binary, failed int, part string, good boolean, toxic boolean, id long, later boolean, n long")
    changes = counted.withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(states))).groupBy("bucket").applyInPandasWithState(
        _first_holders, _COUNTERS, "holders binary", "append", GroupStateTimeout.NoTimeout)

    folder = fresh_dir(spark, "filter-audit")
    spark.createDataFrame([], _COUNTERS).write.parquet(f"{folder}/counters/batch=none")

    def store(batch: DataFrame, number: int) -> None:
        """A batch that runs again replaces its own changes."""
        batch.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(
            f"{folder}/counters/batch={number}")

    changes.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    counters = spark.read.schema(_COUNTERS).parquet(f"{folder}/counters").groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    places = counters.where("n != 0").select("*", F.inline(_orders()))
    fails, fell = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    steps = places.groupBy("part", "filter_order", "step", "bit").agg(
        count(~fails & ~fell).alias("kept"), count(fails & ~fell).alias("removed"), count(fails & fell).alias("redundant"),
        count(F.col("failed") == F.col("bit")).alias("unique_fails"), count(fails & ~fell & F.col("good")).alias("good_lost"),
        count(fails & ~fell & F.col("toxic")).alias("toxic_lost"))
    shapley = steps.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "bit"]).drop("bit")
