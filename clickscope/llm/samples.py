"""A bounded, repeatable sample of labelled texts as bags of hashed byte grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import LOWER, blocks, gram_slots


@dataclass(frozen=True)
class Grams:
    """Which byte grams are hashed into how many slots."""

    sizes: tuple[int, ...]
    bits: int
    lower: bool = True

    def slots(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        data = LOWER[data] if self.lower else data
        return [gram_slots(data, offsets, size, self.bits) for size in self.sizes]


@dataclass(frozen=True)
class LabelledBags:
    """Labels (0 or 1), their share among all labelled rows, and each text's distinct slots with counts."""

    labels: np.ndarray
    shares: np.ndarray
    slots: list[np.ndarray]
    counts: list[np.ndarray]

    def where(self, use: np.ndarray) -> LabelledBags:
        """The bags of the chosen rows."""
        at = np.flatnonzero(use)
        return LabelledBags(self.labels[at], self.shares, [self.slots[i] for i in at], [self.counts[i] for i in at])


def _bags(batches: Iterator[pa.RecordBatch], grams: Grams, max_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            found = grams.slots(data, offsets)
            slots, counts = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                step = 1 + (b - a) // max_bytes  # a long text gives grams from all of it, but no more than others
                own, count = np.unique(np.concatenate([s[a:b:step] for s in found]), return_counts=True)
                slots.append(own[own < 1 << grams.bits])
                counts.append(count[:len(slots[-1])].astype(np.int32))
            rows = batch.slice(first, len(slots))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(slots, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["id", "label", "slots", "counts"])


def labelled_bags(docs: DataFrame, labels: DataFrame, grams: Grams, per_label: int, max_bytes: int) -> LabelledBags:
    """Sample about ``per_label`` texts of each label from ``docs`` (id, text) by ``labels`` (id, label).

    The sample is drawn among the labels alone, by a hash of their id, so only
    its own texts are read out of the corpus. Of a text longer than
    ``max_bytes``, every second (third, ...) gram counts, so the driver holds a
    bounded number of grams. Rows without a text or a label of 0 or 1 are
    passed over.
    """
    labels = labels.where("id IS NOT NULL AND label IN (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    totals = dict(labels.groupBy("label").count().collect())
    total = np.array([totals.get(k, 0) for k in (0, 1)], float)
    rate = [min(1.0, per_label / max(n, 1)) for n in total]
    place = F.pmod(F.xxhash64(F.col("id"), F.lit("sample")), F.lit(1 << 20))
    chosen = F.broadcast(labels.where(place < F.when(F.col("label") == 1, rate[1]).otherwise(rate[0]) * (1 << 20)))
    found = docs.where("text IS NOT NULL").select("id", "text").join(chosen, "id").mapInArrow(
        partial(_bags, grams=grams, max_bytes=max_bytes), "id long, label int, slots array<int>, counts array<int>").toArrow()
    found = found.sort_by("id")
    return LabelledBags(found["label"].to_numpy(), total / max(total.sum(), 1),
                        [s.values.to_numpy() for s in found["slots"]], [c.values.to_numpy() for c in found["counts"]])
