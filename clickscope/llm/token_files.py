"""Corpora as compressed token-id files, in document order, and back."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.id_codec import decode_ids, encode_ids
from clickscope.llm.tokens import TextEncoder, tokenizer_json

BLOCK_IDS = 1 << 21
KEPT_UNITS = 400_000  # about 70 MB with their ids; a forgotten word is encoded again
_FILE = "shard long, block long, n_ids long, doc_ids array<long>, doc_lengths array<long>, payload binary"


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, block_ids: int) -> Iterator[pa.RecordBatch]:
    shard, block, parts, docs, lengths = TaskContext.get().partitionId(), 0, [], [], []

    def flush() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "block": block, "n_ids": len(ids), "doc_ids": docs, "doc_lengths": lengths,
            "payload": encode_ids(ids)}], pa.schema([
                ("shard", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

    encoder = TextEncoder(definition, KEPT_UNITS)
    for batch in batches:
        for first, ids, bounds in encoder.encode(batch.column(1)):
            parts.append(ids)
            docs += batch.column(0).slice(first, len(bounds) - 1).to_pylist()
            lengths += np.diff(bounds).tolist()
            if sum(map(len, parts)) >= block_ids:
                yield flush()
                block, parts, docs, lengths = block + 1, [], [], []
    if parts:
        yield flush()


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            before, docs, lengths, payload = (batch.column(k)[row] for k in range(4))
            ids = decode_ids(payload.as_py()).astype("<u4")
            lengths = lengths.values.to_numpy()
            ends = np.cumsum(lengths)
            texts = pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(ends - lengths + before.as_py()), pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, block_ids: int = BLOCK_IDS,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents in ascending id order and write them as blocks of compressed ids under ``path``.

    The files are Parquet, so Spark commits them whole on any store. Each row
    is one block: shard and block number (together the order of the corpus),
    the documents in it and their lengths, and the ids as packed by
    ``id_codec.encode_ids``. Blocks hold whole documents and about
    ``block_ids`` ids, so any block can be read alone.

    A NULL or empty text is its end id alone. Rows with a NULL id come first;
    rows that repeat an id stand next to each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_encoded, definition=tokenizer_json(tokenizer), block_ids=block_ids), _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 32 bits)."""
    files = spark.read.parquet(path)
    sizes = files.select("shard", "block", "n_ids")
    # One row per shard passes through the window without a key; a shard is one writing task.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before_shard"))
    starts = sizes.join(shards, "shard").select("shard", "block", (F.col("before_shard") + F.sum("n_ids").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")).alias("before"))
    return files.join(starts, ["shard", "block"]).select("before", "doc_ids", "doc_lengths", "payload").mapInArrow(
        _decoded, "doc_id long, start long, n_tokens long, ids binary")
