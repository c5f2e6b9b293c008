"""Click, order and payment counts per category, and their rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def rank_order():
    """Ranking order: clicks, orders, payments descending, then category id."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def category_occurrences(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per category occurrence: the clicked category of a row and
    every id of its order and payment lists (an id listed twice counts twice),
    tagged with its kind and the row's columns in ``by``. One ``explode`` over one scan."""
    def tagged(ids, kind: int):
        return F.transform(
            F.coalesce(ids, F.array().cast("array<bigint>")),
            lambda i: F.struct(i.alias("category_id"), F.lit(kind).alias("kind")),
        )

    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit(0).alias("kind"))),
    ).otherwise(F.array().cast("array<struct<category_id:bigint,kind:int>>"))
    occ = F.concat(click, tagged(F.col("order_category_ids"), 1), tagged(F.col("pay_category_ids"), 2))
    return actions.select(*by, F.explode(occ).alias("o")).select(*by, "o.category_id", "o.kind")


def category_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per category (and value of the columns in ``by``): clicks, order-list and payment-list occurrences (0 when none).

    The per-kind counts are partial aggregates, so a popular category is
    folded in every map task before the shuffle.
    """
    return category_occurrences(actions, by).groupBy(*by, "category_id").agg(
        F.count_if(F.col("kind") == 0).alias("click_count"),
        F.count_if(F.col("kind") == 1).alias("order_count"),
        F.count_if(F.col("kind") == 2).alias("pay_count"),
    )


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (descending),
    then id; ``rank`` is the position. The limit is taken first (a per-task
    top-k merged on the driver side of the plan), so only k rows are ranked."""
    top = counts.orderBy(*rank_order()).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))


def segment_top_categories(actions: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories of every audience segment (age in tens, and sex).

    A session belongs to its user's segment with all its rows. Only the
    counts per segment and category are ranked, not the log.
    """
    segment = ("age_band", "sex")
    members = sessions.select("session_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "sex")
    counts = category_counts(actions.join(members, "session_id"), segment)
    rank = F.row_number().over(Window.partitionBy(*segment).orderBy(*rank_order()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= int(k))


def category_conversion(counts: DataFrame) -> DataFrame:
    """Click-to-order and order-to-payment rates, unrounded, NULL on a zero
    denominator."""
    return counts.select(
        "category_id", *COUNT_COLUMNS,
        F.try_divide(F.col("order_count").cast("double"), F.col("click_count")).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"), F.col("order_count")).alias("pay_rate"),
    )


def top_category_sessions(actions: DataFrame, top: DataFrame, k: int = 10) -> DataFrame:
    """For each ranked category, the ``k`` sessions that clicked it most
    (ties by session id). ``top`` has at most a fixed number of rows and is
    broadcast; the per-category rank bound is a constant, so each map task
    keeps only its best ``k`` sessions per category before the shuffle."""
    clicks = actions.join(
        F.broadcast(top.select(F.col("category_id").alias("click_category_id"))),
        "click_category_id", "left_semi",
    )
    per_session = clicks.groupBy(
        F.col("click_category_id").alias("category_id"), "session_id"
    ).agg(F.count(F.lit(1)).alias("click_count"))
    order = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    ranked = per_session.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= int(k))


# DuckDB SQL for category_counts over a set of typed actions ({actions}).
CATEGORY_COUNTS_SQL = """
WITH a AS ({actions}),
o AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM a WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 1 FROM a WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT unnest(pay_category_ids), 2 FROM a WHERE pay_category_ids IS NOT NULL)
SELECT category_id, count(*) FILTER (WHERE kind = 0) AS click_count,
       count(*) FILTER (WHERE kind = 1) AS order_count,
       count(*) FILTER (WHERE kind = 2) AS pay_count
FROM o GROUP BY category_id
"""

# DuckDB SQL for category_conversion; {counts} is the category counts SQL.
CATEGORY_CONVERSION_SQL = """
WITH c AS ({counts})
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_rate,
       CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_rate
FROM c
"""

# DuckDB SQL for the top ten categories of task {task_id}; {counts} is the
# category counts SQL over the task's filtered session actions.
TOP_CATEGORIES_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
            AS INTEGER) AS rank
FROM ({counts}) ORDER BY rank LIMIT 10
"""
