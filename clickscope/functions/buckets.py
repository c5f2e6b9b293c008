"""Duration and step-count buckets and the rounded bucket shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit-duration buckets in whole seconds, inclusive, as (label, low, high);
# high None means no upper end. A zero-second session falls in none.
VISIT_LENGTH_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step-count buckets, inclusive, as (label, low, high).
STEP_LENGTH_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    return value >= low if high is None else value.between(low, high)


def visit_bucket_columns() -> list[str]:
    return [f"visit_length_{label}" for label, _, _ in VISIT_LENGTH_BUCKETS]


def step_bucket_columns() -> list[str]:
    return [f"step_length_{label}" for label, _, _ in STEP_LENGTH_BUCKETS]


def bucket_count_aggs(visit_length: str = "visit_length", step_length: str = "step_length") -> list[Column]:
    """One ``count_if`` per bucket, named like :func:`visit_bucket_columns`;
    all fit in one aggregation pass with partial (map-side) aggregation."""
    visits = [
        F.count_if(in_bucket(F.col(visit_length), lo, hi)).alias(f"visit_length_{label}")
        for label, lo, hi in VISIT_LENGTH_BUCKETS
    ]
    steps = [
        F.count_if(in_bucket(F.col(step_length), lo, hi)).alias(f"step_length_{label}")
        for label, lo, hi in STEP_LENGTH_BUCKETS
    ]
    return visits + steps


def half_up_share(count: Column, total: Column) -> Column:
    """``count / total`` rounded half-up to two decimals on the exact fraction.

    Integer arithmetic avoids binary rounding of the quotient:
    round_half_up(100 n / d) = floor((200 n + d) / (2 d)). NULL when total is 0.
    """
    n = count.cast("bigint")
    d = total.cast("bigint")
    scaled = n * 200 + d
    whole = (scaled - scaled % (d * 2)) / (d * 2)  # exact: the division has no remainder
    return F.when(d > 0, F.round(whole) / 100.0)


def ratio_columns() -> list[str]:
    return [f"{c}_ratio" for c in visit_bucket_columns() + step_bucket_columns()]


def share_columns(total: str = "session_count") -> list[Column]:
    """The 15 ratio columns from the bucket counts and the session count."""
    return [
        half_up_share(F.col(c), F.col(total)).alias(f"{c}_ratio")
        for c in visit_bucket_columns() + step_bucket_columns()
    ]
