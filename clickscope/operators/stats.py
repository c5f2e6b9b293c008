"""Session counts, duration and step histograms and the statistics row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.buckets import (
    STEP_LENGTH_BUCKETS,
    VISIT_LENGTH_BUCKETS,
    bucket_count_aggs,
    ratio_columns,
    share_columns,
    step_bucket_columns,
    visit_bucket_columns,
)

STATS_COLUMNS = ["session_count", *ratio_columns()]


def bucket_counts(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Session count and the 15 bucket counts, in one aggregation pass.

    Without group columns the result is exactly one row, also for no input.
    """
    aggs = [F.count(F.lit(1)).alias("session_count"), *bucket_count_aggs()]
    if group_cols:
        return sessions.groupBy(*group_cols).agg(*aggs)
    return sessions.agg(*aggs)


def stats_from_counts(counts: DataFrame, *keep: str) -> DataFrame:
    """Turn bucket counts into half-up rounded shares (NULL when no session)."""
    return counts.select(*keep, "session_count", *share_columns())


def session_stats(sessions: DataFrame, task_id: int) -> DataFrame:
    """One row: task id, session count and the 15 bucket shares."""
    return stats_from_counts(
        bucket_counts(sessions).withColumn("task_id", F.lit(task_id).cast("bigint")), "task_id"
    )


def _histogram(sessions: DataFrame, task_id: int, buckets, columns) -> DataFrame:
    counts = bucket_counts(sessions)
    stack = ", ".join(f"'{label}', {col}" for (label, _, _), col in zip(buckets, columns))
    return counts.select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        F.expr(f"stack({len(buckets)}, {stack}) as (bucket, session_count)"),
    )


def visit_length_histogram(sessions: DataFrame, task_id: int) -> DataFrame:
    """Nine rows, one per duration bucket, zero counts included."""
    return _histogram(sessions, task_id, VISIT_LENGTH_BUCKETS, visit_bucket_columns())


def step_length_histogram(sessions: DataFrame, task_id: int) -> DataFrame:
    """Six rows, one per step bucket, zero counts included."""
    return _histogram(sessions, task_id, STEP_LENGTH_BUCKETS, step_bucket_columns())


def session_count(sessions: DataFrame, session_filter, task_id: int) -> DataFrame:
    """Sessions before and after the audience and behaviour filters.

    Both counts come from one pass over the unfiltered sessions: a plain
    count and a conditional count of the filter predicate.
    """
    cond = session_filter.condition()
    after = F.count(F.lit(1)) if cond is None else F.count_if(F.coalesce(cond, F.lit(False)))
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions_before"), after.alias("sessions_after")
    ).select(F.lit(task_id).cast("bigint").alias("task_id"), "sessions_before", "sessions_after")


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Statistics row per start date of sessions (NULL start left out)."""
    counts = bucket_counts(
        sessions.where(F.col("start_time").isNotNull()).withColumn("date", F.to_date("start_time")),
        "date",
    )
    return stats_from_counts(counts, "date")


def segment_session_stats(sessions: DataFrame) -> DataFrame:
    """Statistics row per age band (age rounded down to tens) and sex."""
    banded = sessions.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return stats_from_counts(bucket_counts(banded, "age_band", "sex"), "age_band", "sex")


# DuckDB SQL for the statistics row of a set of sessions ({sessions} is a
# query yielding them, {task_id} the tag). Shares use the integer form of
# half-up rounding on the exact fraction.
SESSION_STATS_SQL = """
WITH s AS ({sessions}),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS v1,
    count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS v2,
    count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS v3,
    count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS v4,
    count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS v5,
    count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS v6,
    count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS v7,
    count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS v8,
    count(*) FILTER (WHERE visit_length >= 1801) AS v9,
    count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS s1,
    count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS s2,
    count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS s3,
    count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS s4,
    count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS s5,
    count(*) FILTER (WHERE step_length >= 61) AS s6
  FROM s)
SELECT CAST({task_id} AS BIGINT) AS task_id, n AS session_count,
  CASE WHEN n > 0 THEN ((200 * v1 + n) // (2 * n)) / 100.0 END AS visit_length_1s_3s_ratio,
  CASE WHEN n > 0 THEN ((200 * v2 + n) // (2 * n)) / 100.0 END AS visit_length_4s_6s_ratio,
  CASE WHEN n > 0 THEN ((200 * v3 + n) // (2 * n)) / 100.0 END AS visit_length_7s_9s_ratio,
  CASE WHEN n > 0 THEN ((200 * v4 + n) // (2 * n)) / 100.0 END AS visit_length_10s_30s_ratio,
  CASE WHEN n > 0 THEN ((200 * v5 + n) // (2 * n)) / 100.0 END AS visit_length_30s_60s_ratio,
  CASE WHEN n > 0 THEN ((200 * v6 + n) // (2 * n)) / 100.0 END AS visit_length_1m_3m_ratio,
  CASE WHEN n > 0 THEN ((200 * v7 + n) // (2 * n)) / 100.0 END AS visit_length_3m_10m_ratio,
  CASE WHEN n > 0 THEN ((200 * v8 + n) // (2 * n)) / 100.0 END AS visit_length_10m_30m_ratio,
  CASE WHEN n > 0 THEN ((200 * v9 + n) // (2 * n)) / 100.0 END AS visit_length_30m_ratio,
  CASE WHEN n > 0 THEN ((200 * s1 + n) // (2 * n)) / 100.0 END AS step_length_1_3_ratio,
  CASE WHEN n > 0 THEN ((200 * s2 + n) // (2 * n)) / 100.0 END AS step_length_4_6_ratio,
  CASE WHEN n > 0 THEN ((200 * s3 + n) // (2 * n)) / 100.0 END AS step_length_7_9_ratio,
  CASE WHEN n > 0 THEN ((200 * s4 + n) // (2 * n)) / 100.0 END AS step_length_10_30_ratio,
  CASE WHEN n > 0 THEN ((200 * s5 + n) // (2 * n)) / 100.0 END AS step_length_30_60_ratio,
  CASE WHEN n > 0 THEN ((200 * s6 + n) // (2 * n)) / 100.0 END AS step_length_60_ratio
FROM c
"""

# DuckDB SQL for sessions_per_hour of task {task_id}; {sessions} is the SQL of
# its filtered sessions.
SESSIONS_PER_HOUR_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, CAST(start_time AS DATE) AS date,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
FROM ({sessions}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL for sessions_per_day; {per_hour} is the sessions-per-hour SQL.
SESSIONS_PER_DAY_SQL = """
WITH d AS (SELECT task_id, date, CAST(sum(session_count) AS BIGINT) AS session_count
           FROM ({per_hour}) GROUP BY ALL)
SELECT task_id, date, session_count, count(*) OVER () AS days FROM d
"""

# DuckDB SQL for visit_length_histogram of task {task_id} over its filtered
# sessions ({sessions}); the buckets are the inclusive second ranges.
VISIT_LENGTH_HISTOGRAM_SQL = """
WITH b(bucket, lo, hi) AS (VALUES ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 30),
                                  ('30s_60s', 31, 60), ('1m_3m', 61, 180), ('3m_10m', 181, 600),
                                  ('10m_30m', 601, 1800), ('30m', 1801, NULL))
SELECT CAST({task_id} AS BIGINT) AS task_id, b.bucket, count(s.visit_length) AS session_count
FROM b LEFT JOIN ({sessions}) s ON s.visit_length >= b.lo AND (b.hi IS NULL OR s.visit_length <= b.hi)
GROUP BY b.bucket
"""

# DuckDB SQL for step_length_histogram, as above with the step ranges.
STEP_LENGTH_HISTOGRAM_SQL = """
WITH b(bucket, lo, hi) AS (VALUES ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 30),
                                  ('30_60', 31, 60), ('60', 61, NULL))
SELECT CAST({task_id} AS BIGINT) AS task_id, b.bucket, count(s.step_length) AS session_count
FROM b LEFT JOIN ({sessions}) s ON s.step_length >= b.lo AND (b.hi IS NULL OR s.step_length <= b.hi)
GROUP BY b.bucket
"""

# DuckDB SQL for session_count of task {task_id}: {before} and {after} are
# the SQL of its sessions before and after the filters.
SESSION_COUNT_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, (SELECT count(*) FROM ({before})) AS sessions_before,
       (SELECT count(*) FROM ({after})) AS sessions_after
"""


DAILY_REPORT_COLUMNS = ["date string", *(f"{name} bigint" for name in (
    "active_users", "sessions", "actions", "searches", "clicks", "orders", "pays", "paying_sessions")), "pay_rate double"]


def daily_report(actions: DataFrame) -> DataFrame:
    """Traffic and sales per day of action time.

    Rows are folded per day, session and user first, so each distinct count
    runs over that fold and not over the actions.
    """
    paid = F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()
    kinds = {
        "actions": F.lit(True),
        "searches": F.col("search_keyword").isNotNull(),
        "clicks": F.col("click_product_id").isNotNull() | F.col("click_category_id").isNotNull(),
        "orders": F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull(),
        "pays": paid,
    }
    visits = actions.where(F.col("action_time").isNotNull()).groupBy(F.to_date("action_time").alias("date"), "session_id", "user_id").agg(
        *(F.count_if(kind).alias(name) for name, kind in kinds.items()))
    return visits.groupBy("date").agg(
        F.count_distinct("user_id").alias("active_users"), F.count_distinct("session_id").alias("sessions"),
        *(F.sum(name).alias(name) for name in kinds),
        F.count_distinct(F.when(F.col("pays") > 0, F.col("session_id"))).alias("paying_sessions"),
    ).withColumn("pay_rate", F.col("paying_sessions") / F.col("sessions"))


# DuckDB SQL for daily_report over typed actions ({actions}).
DAILY_REPORT_SQL = """
WITH a AS (SELECT *, CAST(action_time AS DATE) AS day, pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL AS pay
           FROM ({actions}) WHERE action_time IS NOT NULL)
SELECT day AS date, count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions, count(*) AS actions,
       count(search_keyword) AS searches,
       count(*) FILTER (WHERE click_product_id IS NOT NULL OR click_category_id IS NOT NULL) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE pay) AS pays, count(DISTINCT session_id) FILTER (WHERE pay) AS paying_sessions,
       count(DISTINCT session_id) FILTER (WHERE pay) / count(DISTINCT session_id) AS pay_rate
FROM a GROUP BY day
"""
