"""Sketch-based estimates: distinct users, duration quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch sizes (log2 of the bucket count). 2^16 buckets give about 0.4%
# standard error, 2^14 about 0.8%; small sets stay in the sketch's exact
# list mode, so tiny groups are counted almost exactly.
DAILY_USERS_LG_K = 16
AD_USERS_LG_K = 14

# Rank accuracy of the duration quantiles: relative rank error 1/10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(column: str, lg_k: int):
    """Estimated number of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_daily_unique_users(raw: DataFrame) -> DataFrame:
    """Estimated distinct user ids per arrival date (mergeable sketches, so
    every map task folds its rows before the shuffle)."""
    return raw.groupBy("date").agg(approx_distinct("user_id", DAILY_USERS_LG_K).alias("approx_users"))


def approx_visit_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of visit length per start date."""
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = sessions.where(F.col("start_time").isNotNull()).groupBy(
        F.to_date("start_time").alias("date")
    ).agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return per_day.select(
        "date", "sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_keywords(actions: DataFrame, support: float = 0.01) -> DataFrame:
    """Keywords searched in more than ``support`` of all keyword rows.

    Counts are partial aggregates per keyword; the total is one scalar
    aggregate, so the threshold is a literal in the final filter.
    """
    rows = actions.where(F.col("search_keyword").isNotNull())
    counts = rows.groupBy(F.col("search_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("approx_searches")
    )
    total = counts.agg(F.sum("approx_searches")).first()[0] or 0
    return counts.where(F.col("approx_searches") > F.lit(float(support) * total))
