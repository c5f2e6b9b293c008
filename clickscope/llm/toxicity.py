"""Toxicity of texts: averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.samples import Grams, LabelledBags, labelled_bags
from clickscope.llm.text import blocks, text_sums

GRAMS = Grams((3, 4, 5), 18)
PLAIN_GRAMS = 300  # about 100 letters


@dataclass(frozen=True)
class ToxicityModel:
    """Each gram's pull towards label 1 (its embedding times the softmax weights), the bias, and a plain text's mean pull."""

    pull: np.ndarray
    bias: float
    plain: float = 0.0

    def mean(self, pull: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Mean pull of texts from its sum, as if some plain text followed each: a few odd grams don't decide a short text."""
        return (pull + PLAIN_GRAMS * self.plain) / (grams + PLAIN_GRAMS)


def fit_embeddings(bags: LabelledBags, slots: int, size: int = 8, epochs: int = 12, rate: float = 0.05,
                   least_texts: int = 20, scale: float = 30.0) -> ToxicityModel:
    """Train gram embeddings and the softmax over their average together, by minibatches with adaptive steps.

    Grams in fewer than ``least_texts`` sampled texts (or a hundredth of them,
    if that is less) are left out. The bias is corrected from the sample's
    share of labels to that of all labelled rows.
    """
    n = len(bags.labels)
    if len(set(bags.labels.tolist())) < 2:  # nothing to tell apart: the base rate, or an even chance without labels
        share = np.clip(bags.shares[1], 0.01, 0.99) if n else 0.5
        return ToxicityModel(np.zeros(slots + 1, np.float32), float(np.log(share / (1 - share))))
    texts = np.zeros(slots, np.int64)
    for own in bags.slots:
        texts[own] += 1
    known = texts >= max(2, min(least_texts, n // 100))
    rows = []
    for own, count in zip(bags.slots, bags.counts, strict=True):
        use = known[own]
        rows.append((own[use], (count[use] * scale / max(count.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(0)
    embedding = random.normal(0, 0.1 / size, (slots, size)).astype(np.float32)
    weights, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    embedding_steps, weight_steps = np.zeros(slots, np.float32), np.zeros_like(weights)
    target = np.eye(2, dtype=np.float32)[bags.labels]
    for _ in range(epochs):
        order = [i for i in random.permutation(n) if len(rows[i][0])]
        for first in range(0, len(order), 128):
            batch = order[first:first + 128]
            own, share = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in batch])
            hidden = np.add.reduceat(embedding[own] * share[:, None], np.cumsum(sizes) - sizes, 0)
            chance = np.exp((z := hidden @ weights + bias) - z.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - target[batch]) / len(batch)
            back, weight_slope = error @ weights.T, hidden.T @ error
            touched, place = np.unique(own, return_inverse=True)
            slope = np.stack([np.bincount(place, np.repeat(back[:, k], sizes) * share) for k in range(size)], 1)
            embedding_steps[touched] += (slope**2).mean(1)
            embedding[touched] -= rate * slope / np.sqrt(embedding_steps[touched] + 1e-12)[:, None]
            weight_steps += weight_slope**2
            weights -= rate * weight_slope / np.sqrt(weight_steps + 1e-8)
            bias -= rate * error.sum(0)
    pull = np.append((embedding @ (weights[:, 1] - weights[:, 0])) * known * scale, 0).astype(np.float32)
    sampled = np.bincount(bags.labels, minlength=2)
    prior = np.log(bags.shares[1] / bags.shares[0]) - np.log(sampled[1] / sampled[0])
    return ToxicityModel(pull, float(bias[1] - bias[0] + prior))


def _centred(model: ToxicityModel, bags: LabelledBags) -> ToxicityModel:
    """Put a score of 0.5 where label 1 is told best (highest F1) in rows that the model has not learned from.

    Averages over whole texts are small, so the trained bias alone puts most
    texts with label 1 below 0.5. Rows weigh as their label does in the whole
    table, and all cuts nearly as good as the best are averaged.
    """
    sampled = np.bincount(bags.labels, minlength=2)
    if sampled.min() == 0:
        return model
    pull = np.array([model.pull[own] @ count for own, count in zip(bags.slots, bags.counts, strict=True)])
    grams = np.array([count.sum() for count in bags.counts])
    plain = bags.labels == 0
    model = replace(model, plain=float(pull[plain].sum() / max(grams[plain].sum(), 1)))
    mean = model.mean(pull, grams)
    order = np.argsort(-mean, kind="stable")
    mean, label = mean[order], bags.labels[order]
    weight = (bags.shares / sampled)[label]
    quality = 2 * np.cumsum(weight * label) / (np.cumsum(weight) + bags.shares[1])
    cuts = (mean + np.append(mean[1:], mean[-1])) / 2
    return replace(model, bias=-float(cuts[quality >= 0.98 * quality.max()].mean()))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500, max_bytes: int = 20_000) -> ToxicityModel:
    """Learn from ``docs`` (id, text) with ``labels`` (id, label), of which at most about ``per_label`` of each label are used.

    Every fifth of them is kept out of the training and sets the bias.
    """
    bags = labelled_bags(docs, labels, GRAMS, per_label, max_bytes)
    kept_out = np.arange(len(bags.labels)) % 5 == 4
    return _centred(fit_embeddings(bags.where(~kept_out), 1 << GRAMS.bits), bags.where(kept_out))


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            found = GRAMS.slots(data, offsets)
            pull = text_sums(sum(model.pull[s] for s in found), offsets)
            grams = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in GRAMS.sizes)
            logit = np.clip(model.mean(pull, grams) + model.bias, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(pull)), pa.array(1 / (1 + np.exp(-logit)))], ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col`` and score (0 to 1).

    The average of a text's embeddings under the softmax is the average of its
    grams' pulls, so the model travels as one number a gram. A NULL or empty
    text scores like a plain one. Rows with NULL or repeated ids are
    scored like others; other columns are not read.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        partial(_scores, model=model), "id long, score double").withColumnRenamed("id", id_col)
