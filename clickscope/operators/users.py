"""User-level analytics: activity profiles, inactivity sessions, retention
cohorts and identities linked through shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.parse import ntz_epoch_seconds

# A new activity session starts after more than this many idle seconds.
INACTIVITY_GAP_SECONDS = 1800


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per user: sessions, actions by kind, first and last seen."""
    rows = actions.where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(F.col("click_product_id").isNotNull() | F.col("click_category_id").isNotNull()).alias("clicks"),
        F.count_if(F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull()).alias("orders"),
        F.count_if(F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()).alias("pays"),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"),
    )


def sessions_by_inactivity(actions: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS,
                           checkpoint=None) -> DataFrame:
    """Split each user's activity at gaps of more than ``gap_seconds``.

    Rows are first folded into buckets of ``gap_seconds`` width: two rows of
    one bucket are less than the gap apart, so a split can only fall between
    buckets. The ordered window then runs over at most one row per user and
    bucket instead of every action, which keeps a very active user (a crawler
    holding a large share of the log) from sorting all its rows in one task.
    The log is folded map-side into one row per (user, bucket, session); the
    bucket rows and the upstream session counts both come from that table
    (the counts through a join on (user, bucket) to the numbered buckets),
    so no list of session ids is ever gathered into one row. ``checkpoint``
    (a DataFrame -> DataFrame function) materializes that table once, so its
    uses do not each read the log again.
    """
    rows = actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull()).select(
        "user_id", "session_id", "action_time",
        F.floor(ntz_epoch_seconds(F.col("action_time")) / gap_seconds).alias("_bucket"),
    )
    per_session = rows.groupBy("user_id", "_bucket", "session_id").agg(
        F.min("action_time").alias("_first"),
        F.max("action_time").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    if checkpoint is not None:
        per_session = checkpoint(per_session)
    buckets = per_session.groupBy("user_id", "_bucket").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_rows").alias("_rows"),
    )
    order = Window.partitionBy("user_id").orderBy("_bucket")
    previous_last = F.lag("_last").over(order)
    starts = F.when(
        previous_last.isNull()
        | (F.timestamp_diff("SECOND", previous_last, F.col("_first")) > gap_seconds), 1
    ).otherwise(0)
    numbered = buckets.withColumn(
        "_session", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = numbered.groupBy("user_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_rows").cast("bigint").alias("step_count"),
    )
    bucket_sessions = per_session.where(F.col("session_id").isNotNull()).select(
        "user_id", "_bucket", "session_id"
    )
    upstream = bucket_sessions.join(
        numbered.select("user_id", "_bucket", "_session"), ["user_id", "_bucket"]
    ).groupBy("user_id", "_session").agg(F.count_distinct("session_id").alias("_upstream"))
    return spans.join(upstream, ["user_id", "_session"], "left").select(
        "user_id", "session_start", "session_end", "step_count",
        F.coalesce(F.col("_upstream"), F.lit(0)).cast("bigint").alias("upstream_sessions"),
    )


def user_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Users of each first-activity day active again ``day_offset`` days later.

    One shuffle gathers each user's distinct active days (at most one entry
    per day of the log, folded map-side); the cohort is the earliest of them.
    """
    days = actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull()).groupBy(
        "user_id"
    ).agg(F.collect_set(F.to_date("action_time")).alias("_days"))
    per_user = days.select(
        F.array_min("_days").alias("cohort_date"), F.explode("_days").alias("_day")
    )
    activity = per_user.groupBy(
        "cohort_date", F.date_diff(F.col("_day"), F.col("cohort_date")).cast("int").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = activity.where(F.col("day_offset") == 0).select(
        "cohort_date", F.col("active_users").alias("cohort_size")
    )
    return activity.join(sizes, "cohort_date")


def identity_components(actions: DataFrame, checkpoint=None) -> DataFrame:
    """Connected groups of user ids linked by shared upstream sessions.

    Only sessions with two or more distinct users link anything, so the
    label propagation runs on that (small) edge set: each round gives a
    session the smallest label of its users and each user the smallest label
    of its sessions, until no label changes. Every other user is its own
    group of one. ``checkpoint`` (a DataFrame -> DataFrame function) cuts the
    lineage of each round. Labels only ever decrease, so the loop ends after
    at most as many rounds as the longest chain of linked users; it has no
    cap that could stop it before every group is complete.
    """
    pairs = actions.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).select(
        "session_id", "user_id"
    ).distinct()
    shared = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") > 1)
    edges = pairs.join(shared.select("session_id"), "session_id", "left_semi")
    if checkpoint is not None:
        edges = checkpoint(edges)
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id"))
    while True:
        session_label = edges.join(labels, "user_id").groupBy("session_id").agg(F.min("label").alias("label"))
        new_labels = edges.join(session_label, "session_id").groupBy("user_id").agg(
            F.min("label").alias("label")
        )
        if checkpoint is not None:
            new_labels = checkpoint(new_labels)
        changed = new_labels.alias("n").join(labels.alias("o"), "user_id").where(
            F.col("n.label") != F.col("o.label")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    everyone = pairs.select("user_id").union(
        actions.where(F.col("user_id").isNotNull()).select("user_id")
    ).distinct()
    assigned = everyone.join(labels, "user_id", "left").select(
        "user_id", F.coalesce(F.col("label"), F.col("user_id")).alias("component_id")
    )
    sizes = assigned.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component_id").select("user_id", "component_id", "component_size")


# DuckDB SQL for user_activity_summary over typed actions ({actions}).
USER_ACTIVITY_SUMMARY_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE user_id IS NOT NULL)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS actions,
       count(*) FILTER (WHERE search_keyword IS NOT NULL) AS searches,
       count(*) FILTER (WHERE click_product_id IS NOT NULL OR click_category_id IS NOT NULL) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL) AS pays,
       min(action_time) AS first_seen, max(action_time) AS last_seen
FROM a GROUP BY user_id
"""

# DuckDB SQL for sessions_by_inactivity over typed actions ({actions}),
# splitting at gaps of more than {gap} seconds.
SESSIONS_BY_INACTIVITY_SQL = """
WITH a AS (SELECT user_id, session_id, action_time FROM ({actions})
           WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(action_time) OVER w IS NULL
                       OR date_diff('second', lag(action_time) OVER w, action_time) > {gap}
                     THEN 1 ELSE 0 END AS starts
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY action_time)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY action_time, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM f)
SELECT user_id, min(action_time) AS session_start, max(action_time) AS session_end,
       count(*) AS step_count, count(DISTINCT session_id) AS upstream_sessions
FROM n GROUP BY user_id, n
"""

# DuckDB SQL for user_retention_cohorts over typed actions ({actions}).
USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS d FROM ({actions})
           WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
u AS (SELECT user_id, min(d) AS cohort_date FROM a GROUP BY user_id),
c AS (SELECT u.cohort_date, CAST(date_diff('day', u.cohort_date, a.d) AS INTEGER) AS day_offset,
             count(*) AS active_users
      FROM a JOIN u USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM u GROUP BY cohort_date)
SELECT c.cohort_date, c.day_offset, c.active_users, s.cohort_size FROM c JOIN s USING (cohort_date)
"""
