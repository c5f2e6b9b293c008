"""Data-quality counts of the raw action log per arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.parse import parse_action_time
from clickscope.schemas import VISIT_ACTIONS


def action_quality_report(raw: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Per arrival date: rows, repeated rows, NULL session ids, bad times,
    late rows, unknown users and cities, NULL users.

    Rows are counted per date, user and city first, so the dimension lookups
    run over these counts. Distinct rows (all columns equal, NULLs equal) are
    counted apart: rows are shuffled before they are compared, because a
    comparison within each part of the log would hold nearly all of that part
    in memory and find few repeats.
    """
    columns = [f.name for f in VISIT_ACTIONS.fields]
    t = parse_action_time(F.col("action_time"))
    counts = raw.groupBy("date", "user_id", "city_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_rows"),
        F.count_if(t.isNull()).alias("bad_time_rows"),
        F.count_if(t.isNotNull() & (F.to_date(t) < F.try_to_date(F.col("date"), "yyyy-MM-dd"))).alias("late_rows"),
    )
    known_users = users.select("user_id", F.lit(True).alias("_known_user")).distinct()
    known_cities = cities.select("city_id", F.lit(True).alias("_known_city")).distinct()
    flagged = counts.join(known_users, "user_id", "left").join(known_cities, "city_id", "left")

    def rows_where(cond):
        return F.when(cond, F.col("rows")).otherwise(0)

    flags = flagged.select(
        "date", "rows", F.lit(0).alias("_distinct"), "null_session_rows", "bad_time_rows", "late_rows",
        rows_where(F.col("user_id").isNotNull() & F.col("_known_user").isNull()).alias("unknown_user_rows"),
        rows_where(F.col("city_id").isNotNull() & F.col("_known_city").isNull()).alias("unknown_city_rows"),
        rows_where(F.col("user_id").isNull()).alias("null_user_rows"),
    )
    distinct = raw.select(*columns).repartition(*columns).distinct().groupBy("date").agg(F.count(F.lit(1)).alias("_distinct"))
    totals = flags.unionByName(distinct, allowMissingColumns=True).groupBy("date").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in flags.columns if c != "date"))
    return totals.select("date", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), *flags.columns[3:])


# DuckDB SQL for action_quality_report over the raw tables; a time is
# parsable under the same layout rule as in the typed actions.
ACTION_QUALITY_REPORT_SQL = """
WITH v AS (SELECT *, CASE WHEN regexp_full_match(action_time,
                            '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS t
           FROM visit_actions),
d AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM visit_actions) GROUP BY date)
SELECT v.date, count(*) AS rows, count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE session_id IS NULL) AS null_session_rows,
       count(*) FILTER (WHERE t IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE t IS NOT NULL AND CAST(t AS DATE) < TRY_CAST(v.date AS DATE)) AS late_rows,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users))
         AS unknown_user_rows,
       count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_areas))
         AS unknown_city_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows
FROM v JOIN d ON v.date = d.date GROUP BY v.date
"""
