"""Stored analysis tasks: lookup by id and decoding of the JSON parameters.

A task row carries a JSON object whose values are arrays, for example
``{"startDate": ["2026-06-01"], "startAge": [20], "cities": ["A,B"]}``.
Decoding is done by Spark (``from_json``) for the whole task table at once;
only a single requested task is ever collected to the driver, to turn its
parameters into literals that Catalyst can fold and push into scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.parse import json_object

PARAM_SCHEMA = "map<string,array<string>>"

# JSON parameter names, as stored, and the decoded column each one feeds.
SCALAR_DATE_PARAMS = {"start_date": "startDate", "end_date": "endDate"}
SCALAR_INT_PARAMS = {"start_age": "startAge", "end_age": "endAge"}
TEXT_LIST_PARAMS = {"professionals": "professionals", "cities": "cities", "keywords": "keywords"}
INT_LIST_PARAMS = {"category_ids": "categoryIds", "target_page_flow": "targetPageFlow"}

DECODED_COLUMNS = [
    "task_id", "task_type", "start_date", "end_date", "start_age", "end_age",
    "professionals", "cities", "sex", "keywords", "category_ids", "target_page_flow", "valid",
]


class TaskError(ValueError):
    """A task is missing or its parameters cannot drive a run."""


def _values(params: Column, key: str) -> Column:
    return F.try_element_at(params, F.lit(key))


def _first(params: Column, key: str) -> Column:
    return F.get(_values(params, key), 0)


def _pieces(params: Column, key: str) -> Column:
    """Every element of the array split on commas, empty pieces dropped."""
    elements = F.filter(_values(params, key), lambda x: x.isNotNull())
    pieces = F.flatten(F.transform(elements, lambda x: F.split(x, ",")))
    return F.filter(pieces, lambda p: p != "")


def _non_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def decode_task_params(tasks: DataFrame) -> DataFrame:
    """One row per task with one typed column per parameter and ``valid``.

    Scalars take the first array element; lists take every element, each
    split on commas, with empty pieces dropped and text kept exactly. An
    absent key, an empty array or no remaining value gives NULL, and so does
    an unparsable scalar; unparsable pieces of an integer list are dropped.
    ``valid`` is true when the JSON parses and has a start date.
    """
    params = json_object(F.col("task_param"), PARAM_SCHEMA)
    cols = {"task_id": F.col("task_id"), "task_type": F.col("task_type")}
    for name, key in SCALAR_DATE_PARAMS.items():
        cols[name] = F.try_to_date(_first(params, key), "yyyy-MM-dd")
    for name, key in SCALAR_INT_PARAMS.items():
        cols[name] = _first(params, key).try_cast("int")
    for name, key in TEXT_LIST_PARAMS.items():
        cols[name] = _non_empty(_pieces(params, key))
    cols["sex"] = F.when(_first(params, "sex") != "", _first(params, "sex"))
    for name, key in INT_LIST_PARAMS.items():
        ints = F.filter(
            F.transform(_pieces(params, key), lambda p: p.try_cast("bigint")),
            lambda i: i.isNotNull(),
        )
        cols[name] = _non_empty(ints)
    decoded = tasks.select(params.alias("_params"), *[c.alias(n) for n, c in cols.items()])
    return decoded.select(
        *[c for c in DECODED_COLUMNS if c != "valid"],
        (F.col("_params").isNotNull() & F.col("start_date").isNotNull()).alias("valid"),
    )


def lookup_task(tasks: DataFrame, task_id: int) -> DataFrame:
    """The one stored task with ``task_id``; raises :class:`TaskError` if absent."""
    row = tasks.where(F.col("task_id") == F.lit(task_id).cast("bigint"))
    if not row.limit(1).collect():
        raise TaskError(f"task {task_id} does not exist")
    return row


@dataclass(frozen=True)
class TaskParams:
    """Decoded parameters of one task, as plain Python values."""

    task_id: int
    task_type: str | None
    start_date: dt.date | None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] | None = None
    valid: bool = True

    @property
    def start_text(self) -> str:
        return self.start_date.isoformat()

    @property
    def end_text(self) -> str | None:
        return self.end_date.isoformat() if self.end_date else None

    @classmethod
    def from_row(cls, row) -> "TaskParams":
        d = row.asDict()
        for key in ("professionals", "cities", "keywords", "category_ids", "target_page_flow"):
            if d[key] is not None:
                d[key] = tuple(d[key])
        return cls(**{k: d[k] for k in DECODED_COLUMNS})


def load_task(tasks: DataFrame, task_id: int, task_type: str | None = None) -> TaskParams:
    """Decode and validate one task; raises :class:`TaskError` when the task
    is missing, has invalid parameters or is of another type."""
    rows = decode_task_params(lookup_task(tasks, task_id)).limit(2).collect()
    if len(rows) != 1:
        raise TaskError(f"task {task_id}: expected one stored row, found {len(rows)}")
    params = TaskParams.from_row(rows[0])
    if not params.valid:
        raise TaskError(f"task {task_id}: parameters are not valid (unparsable JSON or no start date)")
    if task_type is not None and params.task_type != task_type:
        raise TaskError(f"task {task_id}: is a '{params.task_type}' task, not '{task_type}'")
    return params
