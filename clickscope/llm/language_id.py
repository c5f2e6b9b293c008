"""Language of texts: multinomial naive Bayes over hashed byte grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.samples import Grams
from clickscope.llm.text import blocks, text_sums

GRAMS = Grams((1, 2, 3), 14)
UNKNOWN = "und"

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and the log probability of each gram (last row: none) in each of them."""

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gram counts of each language over all of a task's texts."""
    found: dict[str, np.ndarray] = {}
    size = 1 << GRAMS.bits
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for first, data, offsets in blocks(batch.column(0)):
            slots = GRAMS.slots(data, offsets)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                total = found.setdefault(languages[first + k], np.zeros(size + 1, np.int64))
                for one in slots:
                    total += np.bincount(one[a:b], minlength=size + 1)
    for language, total in found.items():
        used = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "slot", "n"])


def train_languages(rows: DataFrame, per_language: int = 20_000) -> LanguageModel:
    """Learn from ``rows`` (id, text, lang), of which about ``per_language`` texts of each language are used.

    Counts combine on the executors; the driver receives one number a gram and
    language. Rows without a text or a language are passed over.
    """
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    totals = dict(sorted(rows.groupBy("lang").count().collect()))
    limit = F.lit(0)
    for language, n in totals.items():
        limit = F.when(F.col("lang") == language, int(min(1.0, per_language / n) * (1 << 20))).otherwise(limit)
    counts = rows.where(F.pmod(F.xxhash64(F.col("id"), F.lit("sample")), F.lit(1 << 20)) < limit).select("text", "lang").mapInArrow(
        _counts, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = list(totals)
    grams = np.ones((len(languages), 1 << GRAMS.bits))  # every gram is possible
    if len(counts):
        which = np.array([languages.index(x) for x in counts["lang"].to_pylist()])
        grams[which, counts["slot"].to_numpy()] += counts["n"].to_numpy()
    grams = np.log(grams / grams.sum(1, keepdims=True))
    prior = np.log(np.array([*totals.values()], float) / max(sum(totals.values()), 1))
    return LanguageModel(languages, np.append(grams, np.zeros((len(languages), 1)), 1).T.astype(np.float32).copy(), prior)


def _predict(texts: pa.Array, model: LanguageModel, evidence: float) -> pa.Array:
    names, found, scores = np.array([*model.languages, UNKNOWN], object), [], []
    for _, data, offsets in blocks(texts):
        letters = text_sums(_IS_LETTER[data], offsets) > 0
        for k in np.flatnonzero(~letters):  # rare: the letters may be beyond A to Z
            letters[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")))
        if model.languages:
            total = sum(text_sums(model.grams[slots], offsets) for slots in GRAMS.slots(data, offsets))
            grams = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in GRAMS.sizes)
            # Neighbouring grams repeat each other's evidence, so a long text counts as ``evidence`` free ones.
            logit = total * np.minimum(1, evidence / np.maximum(grams, 1))[:, None] + model.prior
            chance = np.exp(logit - logit.max(1, keepdims=True))
            best, score = logit.argmax(1), chance.max(1) / chance.sum(1)
        else:
            best, score = np.zeros(len(letters), int), np.zeros(len(letters))
        found.append(np.where(letters, best, len(names) - 1))
        scores.append(np.where(letters, score, 0.0))
    none = np.empty(0, int)
    return pa.StructArray.from_arrays([pa.array(names[np.concatenate([none, *found])], pa.string()), pa.array(np.concatenate([none, *scores]), pa.float64())],
                                      ["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel, evidence: float = 60.0, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict every whole text's language: ``id_col``, the columns named in ``keep``, lang_pred and score (0 to 1, the language's posterior).

    A text that is NULL, empty or without any letter is ``und`` with score 0.
    Rows with NULL or repeated ids are judged like others; other columns are
    not read. Only the text travels to Python.
    """
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, model, evidence)

    # Not declared deterministic, so that a filter on the result doesn't run it twice.
    judged = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), *keep, judged.alias("_judged"))
    return rows.select(id_col, *keep, "_judged.lang_pred", "_judged.score")
