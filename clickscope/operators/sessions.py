"""Session roll-up and the join with the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = [
    "session_id", "user_id", "search_keywords", "click_category_ids",
    "start_time", "end_time", "visit_length", "step_length",
]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]


def seconds_between(start, end):
    """Whole seconds from ``start`` to ``end``; 0 when either is NULL."""
    return F.coalesce(F.timestamp_diff("SECOND", start, end), F.lit(0)).cast("bigint")


def _keywords():
    return F.array_sort(F.collect_set("search_keyword")).alias("search_keywords")


def _categories():
    return F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids")


def _start_end():
    return [F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time")]


def _steps():
    return F.count(F.lit(1)).alias("step_length")


def _visit_length():
    return seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length")


def by_session(actions: DataFrame, *keys: str) -> DataFrame:
    """``actions`` with each session's rows (and those equal in ``keys``) in one partition.

    For roll-ups that collect sets. Without it Spark collects them within each
    part of the log first, sorting and spilling all of that part, although a
    session has few rows to fold.
    """
    return actions.repartition("session_id", *keys)


def session_rollup(actions: DataFrame) -> DataFrame:
    """One row per session of typed actions.

    user_id is the smallest user id; keyword and category sets are distinct
    and sorted (keywords by code point); start and end are the earliest and
    latest parsed times; step_length counts every row, including repeats and
    rows with no parsable time.

    Every aggregate here is partial: each map task folds its rows into one
    row per session before the shuffle, so a session holding a large share of
    the log does not move its rows across the network.
    """
    rolled = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), _keywords(), _categories(), *_start_end(), _steps(),
    )
    return rolled.select(
        "session_id", "user_id", "search_keywords", "click_category_ids",
        "start_time", "end_time", _visit_length(), "step_length",
    )


def session_keywords(actions: DataFrame) -> DataFrame:
    """Per session: its distinct searched keywords, sorted (the roll-up's
    ``search_keywords`` on its own)."""
    return actions.groupBy("session_id").agg(_keywords())


def session_categories(actions: DataFrame) -> DataFrame:
    """Per session: its distinct clicked category ids, sorted."""
    return actions.groupBy("session_id").agg(_categories())


def session_duration(actions: DataFrame) -> DataFrame:
    """Per session: earliest and latest parsed time and the whole seconds
    between them (0 when the session has no parsable time)."""
    return actions.groupBy("session_id").agg(*_start_end()).select(
        "session_id", "start_time", "end_time", _visit_length()
    )


def session_steps(actions: DataFrame) -> DataFrame:
    """Per session: the number of action rows, repeats included."""
    return actions.groupBy("session_id").agg(_steps())


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, profession, city and sex; sessions of unknown users drop out.

    An inner equi-join on user_id. The planner sizes both sides at run time
    (adaptive execution) and broadcasts the user side only when it is small
    enough; otherwise both sides shuffle on user_id and skewed partitions are
    split.
    """
    return sessions.join(
        users.select("user_id", *USER_ATTRIBUTES), "user_id", "inner"
    ).select(*SESSION_COLUMNS, *USER_ATTRIBUTES)


# DuckDB SQL for session_rollup over an arrival-date range; {typed} is the
# typed-actions SQL of the range.
SESSION_ROLLUP_SQL = """
WITH a AS ({typed})
SELECT session_id, min(user_id) AS user_id,
       list_sort(list_distinct(list(search_keyword))) AS search_keywords,
       list_sort(list_distinct(list(click_category_id))) AS click_category_ids,
       min(action_time) AS start_time, max(action_time) AS end_time,
       coalesce(date_diff('second', min(action_time), max(action_time)), 0) AS visit_length,
       count(*) AS step_length
FROM a GROUP BY session_id
"""

# DuckDB SQL for sessions_with_users; {rollup} is the session roll-up SQL.
SESSIONS_WITH_USERS_SQL = """
WITH s AS ({rollup})
SELECT s.*, u.age, u.professional, u.city, u.sex
FROM s JOIN shop_users u ON s.user_id = u.user_id
"""
