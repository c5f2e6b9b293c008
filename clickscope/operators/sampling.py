"""Day- and hour-stratified sampling of sessions.

The sample size N is split equally over the start days and then in
proportion over each day's hours; within a stratum the sessions with the
smallest MD5 digest of ``'<seed>:<session_id>'`` are chosen. The digest order
depends only on the seed and the id, so the draw is repeatable under any
partitioning and row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.parse import join_ids


def with_start_stratum(sessions: DataFrame) -> DataFrame:
    """Sessions with a start time, tagged with start date and hour."""
    return sessions.where(F.col("start_time").isNotNull()).withColumns(
        {"date": F.to_date("start_time"), "hour": F.hour("start_time").cast("int")}
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions per start date and hour (only strata having sessions)."""
    return with_start_stratum(sessions).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("session_count")
    )


def sessions_per_day(per_hour: DataFrame) -> DataFrame:
    """Per-day totals of :func:`sessions_per_hour` and the number of days.

    The input has at most 24 rows per day, so the window over all days holds
    one small row per day.
    """
    daily = per_hour.groupBy("date").agg(F.sum("session_count").cast("bigint").alias("session_count"))
    return daily.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))


def sample_quotas(per_hour: DataFrame, size: int = 100) -> DataFrame:
    """Quota per stratum: ``min(h, floor(h / d * (size div days)))`` in doubles.

    Remainders are not shared out, so beyond ``size`` days every quota is 0.
    """
    by_day = Window.partitionBy("date")
    every_day = Window.partitionBy()
    with_totals = per_hour.select(
        "date", "hour",
        F.col("session_count").alias("hour_sessions"),
        F.sum("session_count").over(by_day).cast("bigint").alias("day_sessions"),
        F.size(F.collect_set("date").over(every_day)).cast("bigint").alias("days"),
    )
    per_day = (F.lit(int(size)) / F.col("days")).cast("bigint")  # integer part of size / days
    share = F.col("hour_sessions").cast("double") / F.col("day_sessions").cast("double")
    quota = F.least(
        F.col("hour_sessions"), F.floor(share * per_day.cast("double")).cast("bigint")
    )
    return with_totals.select(
        "date", "hour", "hour_sessions", "day_sessions",
        per_day.alias("per_day"), quota.alias("quota"),
    )


def sample_key(session_id, seed: int):
    """Lower-case hex MD5 of ``'<seed>:<session_id>'``: the draw order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), session_id))


# Spark drops rows beyond a constant rank before the shuffle only up to this rank.
EARLY_RANKS = 1000
SAMPLE_COLUMNS = ["session_id", "start_time", "search_keywords", "click_category_ids"]


def sample_sessions(sessions: DataFrame, quotas: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``quota`` sessions from each start day and hour.

    No quota exceeds the constant ``size``. While that is small, Spark keeps
    only the best ``size`` rows per stratum in each map task before the
    shuffle; larger samples are cut by :func:`sample_by_threshold`. So a busy
    hour never sorts all its sessions in one task. The quota table has at most
    24 rows per day and is broadcast.
    """
    if int(size) > EARLY_RANKS:
        return sample_by_threshold(sessions, quotas, seed)
    order = Window.partitionBy("date", "hour").orderBy(
        sample_key(F.col("session_id"), seed), F.col("session_id")
    )
    ranked = (
        with_start_stratum(sessions)
        .select(*SAMPLE_COLUMNS, "date", "hour")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= int(size))
    )
    chosen = ranked.join(F.broadcast(quotas.select("date", "hour", "quota")), ["date", "hour"])
    return chosen.where(F.col("_rank") <= F.col("quota")).select(*SAMPLE_COLUMNS)


def sample_by_threshold(sessions: DataFrame, quotas: DataFrame, seed: int = 42) -> DataFrame:
    """The same choice as :func:`sample_sessions` for quotas of any size.

    Counts of the digests' first three digits (4,096 bins a stratum) show in
    which bin each quota is reached. Sessions of later bins go before the
    shuffle, those of earlier bins are all chosen, and only a bin's own
    sessions are ranked together.
    """
    keyed = with_start_stratum(sessions).select(*SAMPLE_COLUMNS, "date", "hour", sample_key(F.col("session_id"), seed).alias("_key"))
    keyed = keyed.withColumn("_bin", F.substring("_key", 1, 3))
    so_far = Window.partitionBy("date", "hour").orderBy("_bin")
    bins = keyed.groupBy("date", "hour", "_bin").agg(F.count(F.lit(1)).alias("_n")).withColumn("_upto", F.sum("_n").over(so_far))
    before = F.col("_upto") - F.col("_n")
    cuts = bins.join(F.broadcast(quotas.select("date", "hour", "quota")), ["date", "hour"]).where(
        (before < F.col("quota")) & (F.col("quota") <= F.col("_upto"))
    ).select("date", "hour", F.col("_bin").alias("_last"), (F.col("quota") - before).alias("_open"))
    in_bin = Window.partitionBy("date", "hour", "_bin").orderBy("_key", "session_id")
    chosen = keyed.join(F.broadcast(cuts), ["date", "hour"]).where(F.col("_bin") <= F.col("_last")).withColumn(
        "_rank", F.row_number().over(in_bin))
    return chosen.where((F.col("_bin") < F.col("_last")) | (F.col("_rank") <= F.col("_open"))).select(*SAMPLE_COLUMNS)


def session_sample_text(sample: DataFrame) -> DataFrame:
    """The sample in its exported text form: start time as
    ``yyyy-MM-dd HH:mm:ss`` and lists comma-joined in ascending order, NULL
    when empty."""
    return sample.select(
        "session_id",
        F.col("start_time").cast("string").alias("start_time"),
        F.when(F.size("search_keywords") > 0, F.array_join(F.array_sort("search_keywords"), ","))
        .alias("search_keywords"),
        F.when(F.size("click_category_ids") > 0, join_ids(F.array_sort("click_category_ids")))
        .alias("click_category_ids"),
    )


# Session ids of a sample up to this size take a few megabytes and are broadcast.
BROADCAST_SESSIONS = 100_000


def session_actions(actions: DataFrame, sessions: DataFrame, at_most: int | None = None) -> DataFrame:
    """Typed actions of the given sessions (repeats kept).

    A left semi join on session_id. ``at_most`` bounds the number of sessions
    where it is known, as for a sample; few are broadcast, and the planner
    decides about all others.
    """
    ids = sessions.select("session_id")
    few = at_most is not None and int(at_most) <= BROADCAST_SESSIONS
    kept = actions.join(F.broadcast(ids) if few else ids, "session_id", "left_semi")
    return kept.select(*actions.columns)


def session_detail(actions: DataFrame, task_id: int) -> DataFrame:
    """Exported detail rows: task id added, date and city dropped, time as
    text and id lists comma-joined without spaces."""
    return actions.select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        "user_id", "session_id", "page_id",
        F.col("action_time").cast("string").alias("action_time"),
        "search_keyword", "click_category_id", "click_product_id",
        *[join_ids(F.col(c)).alias(c) for c in
          ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")],
    )


# DuckDB SQL for sample_quotas at sample size {size}; {per_hour} is the
# sessions-per-hour SQL of the task.
SAMPLE_QUOTAS_SQL = """
WITH h AS ({per_hour}),
t AS (SELECT task_id, date, hour, session_count AS hour_sessions,
             CAST(sum(session_count) OVER (PARTITION BY date) AS BIGINT) AS day_sessions,
             CAST({size} // (SELECT count(DISTINCT date) FROM h) AS BIGINT) AS per_day
      FROM h)
SELECT task_id, date, hour, hour_sessions, day_sessions, per_day,
       CAST(least(hour_sessions, floor(CAST(hour_sessions AS DOUBLE) / CAST(day_sessions AS DOUBLE)
                                       * CAST(per_day AS DOUBLE))) AS BIGINT) AS quota
FROM t
"""

# DuckDB SQL for sample_sessions of task {task_id} with seed {seed}:
# {sessions} is the SQL of its filtered sessions, {quotas} its quota SQL.
SAMPLE_SESSIONS_SQL = """
WITH r AS (SELECT *, CAST(start_time AS DATE) AS d, CAST(hour(start_time) AS INTEGER) AS h,
                  row_number() OVER (PARTITION BY CAST(start_time AS DATE), hour(start_time)
                                     ORDER BY md5('{seed}:' || session_id), session_id) AS rn
           FROM ({sessions}) WHERE start_time IS NOT NULL)
SELECT CAST({task_id} AS BIGINT) AS task_id, r.session_id, r.start_time, r.search_keywords, r.click_category_ids
FROM r JOIN ({quotas}) q ON r.d = q.date AND r.h = q.hour
WHERE r.rn <= q.quota
"""

# DuckDB SQL for session_detail of task {task_id}; {actions} is the SQL of
# the sampled sessions' typed actions.
SESSION_DETAIL_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, user_id, session_id, page_id,
       strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id,
       click_product_id, array_to_string(order_category_ids, ',') AS order_category_ids,
       array_to_string(order_product_ids, ',') AS order_product_ids,
       array_to_string(pay_category_ids, ',') AS pay_category_ids,
       array_to_string(pay_product_ids, ',') AS pay_product_ids
FROM ({actions})
"""
