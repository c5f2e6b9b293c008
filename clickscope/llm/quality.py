"""Text quality by its nearest labelled neighbours in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.samples import Grams, LabelledBags, labelled_bags
from clickscope.llm.text import blocks

GRAMS = Grams((3,), 12, lower=False)
TEXTS = 256  # scored at a time


@dataclass(frozen=True)
class QualityModel:
    """Gram weights, their latent axes, and the labelled texts' unit vectors with labels and votes."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    share: float


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbours(bags: LabelledBags, slots: int, axes: int = 48) -> QualityModel:
    """Weigh grams by rarity and find the main ``axes`` of the labelled texts' unit vectors."""
    n = len(bags.labels)
    counts = np.zeros((n, slots), np.float32)
    for row, own, count in zip(counts, bags.slots, bags.counts, strict=True):
        row[own] = count
    rarity = np.log((n + 1) / ((counts > 0).sum(0) + 1)).astype(np.float32) + 1
    rows = _unit(np.log1p(counts, out=counts) * rarity)
    # Subspace iteration finds the leading right singular vectors.
    basis = np.random.default_rng(0).normal(size=(slots, min(axes, slots))).astype(np.float32)
    for _ in range(8 if n else 0):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    sampled = np.bincount(bags.labels, minlength=2)
    votes = (bags.shares / np.maximum(sampled, 1))[bags.labels] if n else np.zeros(0)
    return QualityModel(rarity, basis, _unit(rows @ basis), bags.labels, votes.astype(np.float32), float(bags.shares[1]) if n else 0.5)


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_bytes: int = 20_000) -> QualityModel:
    """Learn from ``docs`` (id, text) with ``labels`` (id, label), of which at most about ``per_label`` of each label are used."""
    return fit_neighbours(labelled_bags(docs, labels, GRAMS, per_label, max_bytes), 1 << GRAMS.bits)


def _vote(rows: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """Weighted share of label 1 among each vector's nearest labelled texts."""
    if not len(model.labels):
        return np.full(len(rows), model.share)
    near = rows @ model.vectors.T
    if near.shape[1] > neighbours:
        which = np.argpartition(-near, neighbours, 1)[:, :neighbours]
    else:
        which = np.broadcast_to(np.arange(near.shape[1]), near.shape)
    weight = np.maximum(np.take_along_axis(near, which, 1), 1e-3) ** 8 * model.votes[which]
    return np.clip((weight * model.labels[which]).sum(1) / weight.sum(1), 0, 1)


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel, neighbours: int) -> Iterator[pa.RecordBatch]:
    size = len(model.rarity)
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            [slots] = GRAMS.slots(data, offsets)
            scores = []
            for a in range(0, len(offsets) - 1, TEXTS):
                part = offsets[a:a + TEXTS + 1]
                rows = np.repeat(np.arange(len(part) - 1), np.diff(part)) * (size + 1) + slots[part[0]:part[-1]]
                counts = np.bincount(rows, minlength=(len(part) - 1) * (size + 1)).reshape(-1, size + 1)[:, :size]
                vectors = _unit((np.log1p(counts, dtype=np.float32) * model.rarity) @ model.axes)
                scores.append(np.where(counts.any(1), _vote(vectors, model, neighbours), model.share))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(offsets) - 1),
                                              pa.array(np.concatenate(scores).astype(np.float64))], ["id", "score"])


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = 31, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col`` and score (0 to 1, the neighbours' weighted share of label 1).

    The labelled vectors travel to every task; their number is bounded by the
    training sample. Cosines with all of them are computed in blocks. A NULL
    text, or one too short for a gram, gets the share of label 1 among all
    labelled rows. Rows with NULL or repeated ids are scored like others;
    other columns are not read.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        partial(_scores, model=model, neighbours=neighbours), "id long, score double").withColumnRenamed("id", id_col)
