"""Audience and behaviour filters over sessions with user attributes.

Each filter keeps whole sessions, so step and duration figures are those of
the complete session. A NULL attribute fails an enabled predicate, and an
absent parameter adds no predicate at all (nothing to evaluate per row).
Predicates on user attributes are pushed by Catalyst below the user join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(values: Iterable | None) -> list | None:
    if values is None:
        return None
    out = list(values)
    return out or None


def age_condition(lo: int | None, hi: int | None) -> Column | None:
    """Inclusive age range, enabled only when both bounds are given."""
    if lo is None or hi is None:
        return None
    return F.col("age").between(int(lo), int(hi))


def in_list_condition(column: str, values: Iterable[str] | None) -> Column | None:
    values = _listed(values)
    return None if values is None else F.col(column).isin(values)


def equals_condition(column: str, value: str | None) -> Column | None:
    return None if value is None else F.col(column) == F.lit(value)


def overlap_condition(column: str, values: Iterable | None, element_type: str) -> Column | None:
    values = _listed(values)
    if values is None:
        return None
    wanted = F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
    return F.arrays_overlap(F.col(column), wanted)


def _keep(sessions: DataFrame, cond: Column | None) -> DataFrame:
    return sessions if cond is None else sessions.where(cond)


def filter_age(sessions: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    return _keep(sessions, age_condition(lo, hi))


def filter_professional(sessions: DataFrame, professionals: Iterable[str] | None) -> DataFrame:
    return _keep(sessions, in_list_condition("professional", professionals))


def filter_city(sessions: DataFrame, cities: Iterable[str] | None) -> DataFrame:
    return _keep(sessions, in_list_condition("city", cities))


def filter_sex(sessions: DataFrame, sex: str | None) -> DataFrame:
    return _keep(sessions, equals_condition("sex", sex))


def filter_keywords(sessions: DataFrame, keywords: Iterable[str] | None) -> DataFrame:
    return _keep(sessions, overlap_condition("search_keywords", keywords, "string"))


def filter_categories(sessions: DataFrame, category_ids: Iterable[int] | None) -> DataFrame:
    return _keep(sessions, overlap_condition("click_category_ids", category_ids, "bigint"))


@dataclass(frozen=True)
class SessionFilter:
    """The audience and behaviour part of a task's parameters."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None

    @classmethod
    def of(cls, params) -> "SessionFilter":
        return cls(
            start_age=params.start_age, end_age=params.end_age,
            professionals=params.professionals, cities=params.cities, sex=params.sex,
            keywords=params.keywords, category_ids=params.category_ids,
        )

    def conditions(self) -> list[Column]:
        conds = [
            age_condition(self.start_age, self.end_age),
            in_list_condition("professional", self.professionals),
            in_list_condition("city", self.cities),
            equals_condition("sex", self.sex),
            overlap_condition("search_keywords", self.keywords, "string"),
            overlap_condition("click_category_ids", self.category_ids, "bigint"),
        ]
        return [c for c in conds if c is not None]

    def condition(self) -> Column | None:
        conds = self.conditions()
        return reduce(lambda a, b: a & b, conds) if conds else None


def filter_sessions(sessions: DataFrame, session_filter: SessionFilter) -> DataFrame:
    """Sessions passing every enabled predicate (one ``where``)."""
    return _keep(sessions, session_filter.condition())


def task_filter_condition(task_prefix: str = "t", session_prefix: str = "s") -> Column:
    """The same predicates with the parameters taken from task columns.

    Used when many tasks are evaluated in one job: each session row (alias
    ``session_prefix``) is joined to the columns of the task it is evaluated
    for (alias ``task_prefix``).
    """
    def t(name: str) -> Column:
        return F.col(f"{task_prefix}.{name}")

    def s(name: str) -> Column:
        return F.col(f"{session_prefix}.{name}")

    conds = [
        t("start_age").isNull() | t("end_age").isNull() | s("age").between(t("start_age"), t("end_age")),
        t("professionals").isNull() | F.array_contains(t("professionals"), s("professional")),
        t("cities").isNull() | F.array_contains(t("cities"), s("city")),
        t("sex").isNull() | (s("sex") == t("sex")),
        t("keywords").isNull() | F.arrays_overlap(s("search_keywords"), t("keywords")),
        t("category_ids").isNull() | F.arrays_overlap(s("click_category_ids"), t("category_ids")),
    ]
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))
