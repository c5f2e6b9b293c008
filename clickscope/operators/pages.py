"""Page flow reports: transitions, conversion, dwell, landing pages, paths.

Order within a session is by action time, then page id. Consecutive-row
logic is computed per (session, time bucket) and the few pairs that cross a
bucket edge are rebuilt from one small row per bucket, so a session holding
a large share of the log is spread over many tasks instead of being sorted
in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.parse import ntz_epoch_seconds

# Width in seconds of the time buckets that split long sessions.
ORDER_BUCKET_SECONDS = 60


def flow_rows(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows that take part in page flow: session, time and page known."""
    return actions.where(
        F.col("session_id").isNotNull() & F.col("action_time").isNotNull() & F.col("page_id").isNotNull()
    ).select(*by, "session_id", "action_time", "page_id")


def transitions(rows: DataFrame, bucket_seconds: int = ORDER_BUCKET_SECONDS, by: tuple[str, ...] = ()) -> DataFrame:
    """Every consecutive pair of rows within a session:
    ``(from_page, from_time, to_page, to_time)``; repeated rows stay. The
    columns in ``by`` cut sessions where they change and lead the result.

    One window pass over (session, bucket) gives the pairs inside a bucket
    and, on each bucket's last row, that bucket's first and last rows. Both
    branches share the one shuffle of the rows; only the one-per-bucket edge
    rows are shuffled again by session, to pair the last row of a bucket
    with the first row of the next one.
    """
    bucketed = rows.withColumn(
        "_bucket", F.floor(ntz_epoch_seconds(F.col("action_time")) / bucket_seconds)
    )
    inner = Window.partitionBy(*by, "session_id", "_bucket").orderBy("action_time", "page_id")
    so_far = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_next = bucketed.select(
        *by, "session_id", "_bucket", "action_time", "page_id",
        F.lead("page_id").over(inner).alias("_next_page"),
        F.lead("action_time").over(inner).alias("_next_time"),
        F.first("action_time").over(so_far).alias("_first_time"),
        F.first("page_id").over(so_far).alias("_first_page"),
    )
    within = with_next.where(F.col("_next_page").isNotNull()).select(
        *by, F.col("page_id").alias("from_page"), F.col("action_time").alias("from_time"),
        F.col("_next_page").alias("to_page"), F.col("_next_time").alias("to_time"),
    )
    edges = with_next.where(F.col("_next_page").isNull())
    across = edges.select(
        *by, F.col("page_id").alias("from_page"), F.col("action_time").alias("from_time"),
        F.lead(F.struct(F.col("_first_time").alias("action_time"), F.col("_first_page").alias("page_id")))
        .over(Window.partitionBy(*by, "session_id").orderBy("_bucket")).alias("_to"),
    ).where(F.col("_to").isNotNull()).select(
        *by, "from_page", "from_time",
        F.col("_to.page_id").alias("to_page"), F.col("_to.action_time").alias("to_time"),
    )
    return within.unionByName(across)


def page_transitions(actions: DataFrame) -> DataFrame:
    """Counts of adjacent ``(from_page, to_page)`` steps within sessions."""
    return transitions(flow_rows(actions)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("pair_count")
    )


def page_views(actions: DataFrame) -> DataFrame:
    return flow_rows(actions).groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))


def page_conversion_steps(actions: DataFrame, flow: list[int], spark=None) -> DataFrame:
    """One row per step of ``flow`` with its pair count and the denominator
    of its rate: views of the first page for step 1, the previous step's pair
    count otherwise. The flow's pairs form a small literal table joined to
    the pair counts."""
    if flow is None or len(flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    spark = spark or actions.sparkSession
    steps = spark.createDataFrame(
        [(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))],
        "step int, from_page bigint, to_page bigint",
    )
    counts = page_transitions(actions)
    views = page_views(actions).where(F.col("page_id") == int(flow[0])).select(
        F.lit(1).alias("step"), F.col("views").alias("_views")
    )
    joined = steps.join(counts, ["from_page", "to_page"], "left").withColumn(
        "pair_count", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint")
    ).join(views, "step", "left")
    denominator = F.when(
        F.col("step") == 1, F.coalesce(F.col("_views"), F.lit(0))
    ).otherwise(F.lag("pair_count").over(Window.orderBy("step")))
    return joined.select("step", "from_page", "to_page", "pair_count",
                         denominator.cast("bigint").alias("denominator"))


def page_conversion(actions: DataFrame, flow: list[int], task_id: int, spark=None) -> DataFrame:
    """One row per step of ``flow``: the pair count and its rate, unrounded
    (it may exceed 1), NULL on a zero denominator."""
    steps = page_conversion_steps(actions, flow, spark)
    return steps.select(
        F.lit(task_id).cast("bigint").alias("task_id"), "step", "from_page", "to_page", "pair_count",
        F.try_divide(F.col("pair_count").cast("double"), F.col("denominator")).alias("rate"),
    )


def page_conversion_by_day(actions: DataFrame, flow: list[int], task_id: int) -> DataFrame:
    """``page_conversion`` of every arrival day on its own: each day with page
    views has a row per step of ``flow``. Sessions are cut between days."""
    if len(flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    rows = flow_rows(actions, by=("date",))
    counts = transitions(rows, by=("date",)).groupBy("date", "from_page", "to_page").agg(
        F.count(F.lit(1)).alias("pair_count"))
    steps = F.array(*(
        F.struct(F.lit(i).alias("step"), F.lit(int(a)).cast("bigint").alias("from_page"), F.lit(int(b)).cast("bigint").alias("to_page"))
        for i, (a, b) in enumerate(zip(flow, flow[1:]), 1)))
    days = rows.groupBy("date").agg(F.count_if(F.col("page_id") == int(flow[0])).alias("_views"))
    joined = days.select("date", "_views", F.inline(steps)).join(counts, ["date", "from_page", "to_page"], "left").withColumn(
        "pair_count", F.coalesce("pair_count", F.lit(0).cast("bigint")))
    denominator = F.when(F.col("step") == 1, F.col("_views")).otherwise(
        F.lag("pair_count").over(Window.partitionBy("date").orderBy("step")))
    return joined.select(
        F.lit(task_id).cast("bigint").alias("task_id"), "date", "step", "from_page", "to_page", "pair_count",
        F.try_divide(F.col("pair_count").cast("double"), denominator).alias("rate"))


def page_dwell_times(actions: DataFrame) -> DataFrame:
    """Per page: views, rows with a next row, total and mean seconds to it."""
    rows = flow_rows(actions)
    dwell = transitions(rows).groupBy(F.col("from_page").alias("page_id")).agg(
        F.count(F.lit(1)).alias("dwell_count"),
        F.sum(F.timestamp_diff("SECOND", F.col("from_time"), F.col("to_time"))).cast("bigint")
        .alias("total_dwell_seconds"),
    )
    views = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))
    out = views.join(dwell, "page_id", "left")
    return out.select(
        "page_id", "views",
        F.coalesce(F.col("dwell_count"), F.lit(0)).cast("bigint").alias("dwell_count"),
        F.coalesce(F.col("total_dwell_seconds"), F.lit(0)).cast("bigint").alias("total_dwell_seconds"),
        F.try_divide(F.col("total_dwell_seconds").cast("double"), F.col("dwell_count")).alias("avg_dwell_seconds"),
    )


def landing_pages(actions: DataFrame) -> DataFrame:
    """Entry, exit and bounce sessions per page.

    A session's first and last rows are partial aggregates (min and max of
    ``(time, page)``), so no per-session sort is needed.
    """
    per_session = flow_rows(actions).groupBy("session_id").agg(
        F.min(F.struct("action_time", "page_id")).alias("_first"),
        F.max(F.struct("action_time", "page_id")).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    ends = per_session.select(
        F.explode(F.array(
            F.struct(F.col("_first.page_id").alias("page_id"), F.lit(1).alias("landing"),
                     F.lit(0).alias("exit"), (F.col("_rows") == 1).cast("int").alias("bounce")),
            F.struct(F.col("_last.page_id").alias("page_id"), F.lit(0).alias("landing"),
                     F.lit(1).alias("exit"), F.lit(0).alias("bounce")),
        )).alias("e")
    ).select("e.*")
    return ends.groupBy("page_id").agg(
        F.sum("landing").cast("bigint").alias("landing_sessions"),
        F.sum("exit").cast("bigint").alias("exit_sessions"),
        F.sum("bounce").cast("bigint").alias("bounce_sessions"),
    )


def funnel_paths(actions: DataFrame, steps: int = 5, top: int = 50) -> DataFrame:
    """Most frequent paths of the first ``steps`` pages of sessions.

    The per-session rank bound is a constant, so each map task keeps only the
    first ``steps`` rows of every session before the shuffle.
    """
    order = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    first = flow_rows(actions).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= int(steps))
    paths = first.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", "page_id"))).alias("_steps")
    ).select(F.array_join(F.transform("_steps", lambda s: s["page_id"].cast("string")), ">").alias("path"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    ranked_order = [F.desc("sessions"), F.asc("path")]
    best = counted.orderBy(*ranked_order).limit(int(top))
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*ranked_order)).cast("int"))


# DuckDB SQL for page_transitions over typed actions ({actions}).
PAGE_TRANSITIONS_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE action_time IS NOT NULL AND page_id IS NOT NULL),
p AS (SELECT page_id AS from_page,
             lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM a)
SELECT from_page, to_page, count(*) AS pair_count FROM p WHERE to_page IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL for landing_pages over typed actions ({actions}).
LANDING_PAGES_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE action_time IS NOT NULL AND page_id IS NOT NULL),
s AS (SELECT session_id, arg_min(page_id, (action_time, page_id)) AS first_page,
             arg_max(page_id, (action_time, page_id)) AS last_page, count(*) AS n
      FROM a GROUP BY session_id),
e AS (SELECT first_page AS page_id, 1 AS landing, 0 AS exit, CASE WHEN n = 1 THEN 1 ELSE 0 END AS bounce FROM s
      UNION ALL SELECT last_page, 0, 1, 0 FROM s)
SELECT page_id, CAST(sum(landing) AS BIGINT) AS landing_sessions, CAST(sum(exit) AS BIGINT) AS exit_sessions,
       CAST(sum(bounce) AS BIGINT) AS bounce_sessions
FROM e GROUP BY page_id
"""

# DuckDB SQL for page_dwell_times over typed actions ({actions}).
PAGE_DWELL_TIMES_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE action_time IS NOT NULL AND page_id IS NOT NULL),
n AS (SELECT page_id, date_diff('second', action_time, lead(action_time) OVER w) AS dwell
      FROM a WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
SELECT page_id, count(*) AS views, count(dwell) AS dwell_count,
       CAST(coalesce(sum(dwell), 0) AS BIGINT) AS total_dwell_seconds,
       CASE WHEN count(dwell) = 0 THEN NULL ELSE sum(dwell) / count(dwell) END AS avg_dwell_seconds
FROM n GROUP BY page_id
"""

# DuckDB SQL for funnel_paths over typed actions ({actions}): the first
# {steps} pages of each session, top {top} paths.
FUNNEL_PATHS_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE action_time IS NOT NULL AND page_id IS NOT NULL),
n AS (SELECT session_id, page_id,
             row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS k FROM a),
p AS (SELECT session_id, string_agg(CAST(page_id AS VARCHAR), '>' ORDER BY k) AS path
      FROM n WHERE k <= {steps} GROUP BY session_id),
c AS (SELECT path, count(*) AS sessions FROM p GROUP BY path)
SELECT path, sessions, CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT {top}
"""
