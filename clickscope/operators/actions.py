"""Date-range selection and typing of the raw action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.parse import (
    empty_to_null,
    parse_action_time,
    parse_date,
    parse_id_list,
)

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def date_range_condition(start_date: str, end_date: str | None, column: str = "date"):
    """Inclusive range on the stored ``yyyy-MM-dd`` arrival date.

    The comparison stays on the stored text, which orders like the date it
    names, so the predicate reaches the Parquet scan (and prunes ``date``
    partitions of a partitioned store). ``end_date`` None leaves the range open.
    """
    if start_date is None:
        raise ValueError("a start date is required")
    start = str(start_date)
    cond = F.col(column) >= start
    if end_date:
        cond = cond & (F.col(column) <= str(end_date))
    return cond


def actions_by_date(raw: DataFrame, start_date: str, end_date: str | None = None) -> DataFrame:
    """Raw action rows whose arrival date lies in ``[start_date, end_date]``.

    Rows are unchanged and repeats kept. The filter is on the arrival date, so
    a late row counts on the day it arrived and a session crossing the range
    edge is cut.
    """
    return raw.where(date_range_condition(start_date, end_date))


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Typed action rows keyed by session.

    Rows without a session id are dropped; repeats stay. Dates and times are
    parsed (bad times become NULL), the empty keyword becomes NULL and the id
    lists become ``array<bigint>``.
    """
    return raw.where(F.col("session_id").isNotNull()).select(
        parse_date(F.col("date")).alias("date"),
        "user_id",
        "session_id",
        "page_id",
        parse_action_time(F.col("action_time")).alias("action_time"),
        empty_to_null(F.col("search_keyword")).alias("search_keyword"),
        "click_category_id",
        "click_product_id",
        *[parse_id_list(F.col(c)).alias(c) for c in ID_LIST_COLUMNS],
        "city_id",
    )


def typed_actions_in_range(raw: DataFrame, start_date: str, end_date: str | None = None) -> DataFrame:
    """``normalize_actions`` of the rows in the arrival-date range; the range
    predicate is applied to the raw text so it reaches the scan."""
    return normalize_actions(actions_by_date(raw, start_date, end_date))


# DuckDB SQL over the raw ``visit_actions`` table giving the typed rows of
# normalize_actions for an arrival-date range ({start}, {end}, inclusive);
# the other SQL checks build on it. Braces of the regular expressions
# are doubled for ``str.format``.
NORMALIZED_ACTIONS_SQL = """
SELECT CAST(date AS DATE) AS date, user_id, session_id, page_id,
       CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
       NULLIF(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
       CASE WHEN len(list_filter(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) > 0
       THEN list_filter(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) END AS order_category_ids,
       CASE WHEN len(list_filter(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) > 0
       THEN list_filter(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) END AS order_product_ids,
       CASE WHEN len(list_filter(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) > 0
       THEN list_filter(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) END AS pay_category_ids,
       CASE WHEN len(list_filter(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) > 0
       THEN list_filter(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x, ' ')),
                  lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) END AS pay_product_ids,
       city_id
FROM visit_actions
WHERE session_id IS NOT NULL AND date >= '{start}' AND date <= '{end}'
"""
