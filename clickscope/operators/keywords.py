"""Search keyword popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_popularity(actions: DataFrame, k: int = 20) -> DataFrame:
    """Per day of action time, the ``k`` keywords searched by most sessions
    (then most searches, then keyword text). Keywords are exact text.

    Distinct sessions per (day, keyword) come from a grouping on
    (day, keyword, session) folded map-side; the per-day rank bound is a
    constant, so each map task keeps its best ``k`` rows per day.
    """
    rows = actions.where(F.col("search_keyword").isNotNull() & F.col("action_time").isNotNull())
    per_session = rows.groupBy(
        F.to_date("action_time").alias("date"), F.col("search_keyword").alias("keyword"), "session_id"
    ).agg(F.count(F.lit(1)).alias("_searches"))
    per_keyword = per_session.groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_searches").cast("bigint").alias("searches")
    )
    order = Window.partitionBy("date").orderBy(F.desc("sessions"), F.desc("searches"), F.asc("keyword"))
    ranked = per_keyword.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= int(k))


# DuckDB SQL for keyword_popularity over typed actions ({actions}), top {k}.
KEYWORD_POPULARITY_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE search_keyword IS NOT NULL AND action_time IS NOT NULL),
k AS (SELECT CAST(action_time AS DATE) AS date, search_keyword AS keyword,
             count(DISTINCT session_id) AS sessions, count(*) AS searches
      FROM a GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY sessions DESC, searches DESC, keyword)
                     AS INTEGER) AS rank FROM k)
SELECT date, keyword, sessions, searches, rank FROM r WHERE rank <= {k}
"""
