"""What searches lead to before the session's next search."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickscope.functions.parse import ntz_epoch_seconds

BUCKET_SECONDS = 3600


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode composed form, which Spark has no function for."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per search term: searches, and how many led to a click, an order or a payment.

    A search owns its session's rows from its second up to the next later
    search. Rows are shuffled once, by session and hour, so a very long session
    is not sorted in one task. An hour's last search also owns the rows before
    the session's next search in later hours: these outcomes come from one row
    per session and hour. Rows that are neither a search nor an outcome are
    left out. Terms differ neither by case, outer spaces nor Unicode form; only
    distinct keywords are normalized.
    """
    outcomes = ["clicked", "ordered", "paid"]
    rows = actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull()).select(
        "session_id", ntz_epoch_seconds(F.col("action_time")).alias("at"),
        F.when(F.trim("search_keyword") != "", F.col("search_keyword")).alias("keyword"),
        (F.col("click_product_id").isNotNull() | F.col("click_category_id").isNotNull()).alias("clicked"),
        (F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull()).alias("ordered"),
        (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()).alias("paid"),
    ).where("keyword IS NOT NULL OR clicked OR ordered OR paid").withColumn("hour", F.floor(F.col("at") / BUCKET_SECONDS))
    hour = Window.partitionBy("session_id", "hour")
    searched = F.when(F.col("keyword").isNotNull(), F.col("at"))  # used for both parts below, so that they share one shuffle
    owned = rows.withColumn("search", F.max(searched).over(hour.orderBy("at")))

    # Outcomes before an hour's first search belong to the last search of an earlier hour.
    hours = owned.groupBy("session_id", "hour").agg(
        F.max(searched).alias("last"), *(F.max(F.col("search").isNull() & F.col(o)).alias(o) for o in outcomes))
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = hours.withColumn("search", F.max("last").over(earlier)).where("search IS NOT NULL AND (clicked OR ordered OR paid)").groupBy(
        "session_id", F.floor(F.col("search") / BUCKET_SECONDS).alias("hour"), "search").agg(*(F.max(o).alias(f"later_{o}") for o in outcomes))

    own = Window.partitionBy("session_id", "hour", "search")
    searches = owned.where("search IS NOT NULL").select(
        "session_id", "hour", "search", "keyword", *(F.max(o).over(own).alias(o) for o in outcomes)).where("keyword IS NOT NULL")
    per_keyword = searches.join(later, ["session_id", "hour", "search"], "left").groupBy("keyword").agg(
        F.count("*").alias("searches"),
        *(F.count_if(F.col(o) | F.coalesce(F.col(f"later_{o}"), F.lit(False))).alias(f"{o}_searches") for o in outcomes))
    term = F.lower(F.trim(composed("keyword")))
    return per_keyword.withColumn("term", term).groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ["searches", *(f"{o}_searches" for o in outcomes)]))


# DuckDB SQL for search_outcomes over typed actions ({actions}).
SEARCH_OUTCOMES_SQL = """
WITH a AS (SELECT session_id, action_time AS t, lower(trim(nfc_normalize(search_keyword), ' ')) AS term,
                  click_product_id IS NOT NULL OR click_category_id IS NOT NULL AS clicked,
                  order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL AS ordered,
                  pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL AS paid
           FROM ({actions}) WHERE action_time IS NOT NULL),
s AS (SELECT *, lead(t) OVER (PARTITION BY session_id ORDER BY t) AS until
      FROM (SELECT DISTINCT session_id, t FROM a WHERE term <> '')),
o AS (SELECT s.session_id, s.t, bool_or(clicked) AS clicked, bool_or(ordered) AS ordered, bool_or(paid) AS paid
      FROM s JOIN a ON a.session_id = s.session_id AND a.t >= s.t AND (s.until IS NULL OR a.t < s.until) GROUP BY ALL)
SELECT term, count(*) AS searches, count(*) FILTER (WHERE o.clicked) AS clicked_searches,
       count(*) FILTER (WHERE o.ordered) AS ordered_searches, count(*) FILTER (WHERE o.paid) AS paid_searches
FROM a JOIN o ON a.session_id = o.session_id AND a.t = o.t WHERE term <> '' GROUP BY term
"""
