"""An index from filter values to stored tasks, to find the tasks that a session can belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS = "array<struct<kind:string,value:string>>"


def _keys(kind: str, values: Column) -> Column:
    return F.transform(values.cast("array<string>"), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value"))).cast(_KEYS)


def task_entries(task_days: DataFrame) -> DataFrame:
    """Index entries (date, kind, value, task_id) of tasks given once for each of their days.

    A task is entered under the values of one filter, the most selective one
    that it sets: keywords, then categories, cities, professions and sex. One
    with none of these is entered under a value that all sessions have.
    """
    def given(kind: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), _keys(kind, F.col(column)))

    keys = F.coalesce(
        given("keyword", "keywords"), given("category", "category_ids"), given("city", "cities"), given("professional", "professionals"),
        F.when(F.col("sex").isNotNull(), _keys("sex", F.array("sex"))), _keys("any", F.array(F.lit(""))))
    return task_days.select("date", F.inline(F.array_distinct(keys)), "task_id")


def candidate_sessions(session_days: DataFrame, users: DataFrame, task_days: DataFrame) -> DataFrame:
    """Pairs (task_id, session_id) that can pass the task's filters; no passing pair is missing.

    A session passes only if one of its days in the task's range has the
    task's entered value: a keyword or category of that day, or an attribute
    of its user. So the pairs grow with the sessions that match, not with
    tasks times sessions.
    """
    owned = session_days.join(users.select("user_id", "professional", "city", "sex"), "user_id", "left")
    keys = F.concat(_keys("keyword", F.col("kw")), _keys("category", F.col("cat")), _keys("any", F.array(F.lit(""))),
                    *(_keys(name, F.array(name)) for name in ("city", "professional", "sex")))
    found = owned.select("date", "session_id", F.inline(keys)).join(task_entries(task_days), ["date", "kind", "value"])
    return found.select("task_id", "session_id").distinct()
