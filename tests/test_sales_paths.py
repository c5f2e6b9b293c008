"""Payments credited to ads, outcomes of searches and products ordered together."""

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from clickscope.functions.parse import json_object
from clickscope.operators.actions import NORMALIZED_ACTIONS_SQL
from clickscope.operators.ads import AD_BLACKLIST_HISTORY_SQL, AD_CLEAN_CLICKS_SQL, AD_CLICKS_SQL
from clickscope.operators.attribution import AD_PAYMENT_ATTRIBUTION_SQL, ad_payment_attribution
from clickscope.operators.baskets import PRODUCTS_ORDERED_TOGETHER_SQL, products_ordered_together
from clickscope.operators.searches import SEARCH_OUTCOMES_SQL
from clickscope.plans import report_jobs
from clickscope.streaming import ad_jobs

from .helpers import duckdb_rows, normalize, spark_rows

WHOLE = NORMALIZED_ACTIONS_SQL.format(start="", end="9999-12-31")
CLEAN = AD_CLEAN_CLICKS_SQL.format(clicks=AD_CLICKS_SQL, threshold=5)
CHECKS = {
    "attribution": (ad_jobs.ad_payment_attribution, AD_PAYMENT_ATTRIBUTION_SQL.format(clean=CLEAN, actions=WHOLE, hours=24)),
    "blacklist history": (ad_jobs.ad_blacklist_history, AD_BLACKLIST_HISTORY_SQL.format(clicks=AD_CLICKS_SQL, threshold=5)),
    "search outcomes": (report_jobs.search_outcomes, SEARCH_OUTCOMES_SQL.format(actions=WHOLE)),
    "ordered together": (report_jobs.products_ordered_together, PRODUCTS_ORDERED_TOGETHER_SQL.format(actions=WHOLE, k=10)),
}


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, name, folder):
    query, sql = CHECKS[name]
    tables = str(data_root / folder)
    got = query(spark, tables)
    assert normalize(spark_rows(got)) == normalize(duckdb_rows(tables, sql))


def test_a_payment_goes_to_the_last_click_in_reach(spark):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    clicks = [(base + dt.timedelta(hours=h), u, ad) for h, u, ad in [(0, 1, 7), (0, 1, 5), (30, 1, 9), (3, 2, 7), (1, None, 7)]]
    pays = [(u, base.replace(tzinfo=None) + dt.timedelta(hours=h, seconds=s), [1]) for u, h, s in [
        (1, 0, 0), (1, 24, 0), (1, 24, 1), (1, 29, 0), (1, 30, 0), (1, 54, 0), (2, 2, 0), (2, 4, 0), (2, 4, 0), (3, 4, 0), (None, 4, 0)]]
    found = ad_payment_attribution(
        spark.createDataFrame(clicks, "ts timestamp, user_id bigint, ad_id bigint"),
        spark.createDataFrame(pays, "user_id bigint, action_time timestamp_ntz, pay_product_ids array<bigint>").withColumn(
            "pay_category_ids", F.lit(None).cast("array<bigint>")), 24)
    assert {tuple(r) for r in found.collect()} == {(5, 1, 2, 1), (7, 3, 2, 1), (9, 1, 2, 1)}


def test_large_baskets_keep_all_pairs(spark):
    baskets = {"big": range(60), "small": [3, 4], "one": [3], "twice": [4, 4, 3]}
    rows = spark.createDataFrame([(s, list(p)) for s, p in baskets.items()], "session_id string, order_product_ids array<bigint>")
    found = {(r.product_id, r.other_product_id): r for r in products_ordered_together(rows, k=1000, block=7).collect()}
    assert set(found) == set(permutations(range(60), 2))
    assert (found[3, 4].together_sessions, found[3, 4].confidence, found[3, 4].lift) == (3, 0.75, 1.0)
    assert found[0, 1].together_sessions == 1 and found[3, 4].rank == 1


def test_days_rank_products_as_they_would_alone(spark, odd_dir):
    by_day = report_jobs.area_top_products_by_day(spark, odd_dir, "2026-06-01", "2026-06-05").collect()
    assert by_day and by_day[0].rank in (1, 2, 3)
    alone = report_jobs.area_top_products(spark, odd_dir, "2026-06-03", "2026-06-03")
    assert normalize([tuple(r)[1:-1] for r in by_day if str(r.date) == "2026-06-03"]) == normalize(spark_rows(alone))


def test_text_after_an_object_is_not_json(spark):
    texts = ['{"a": ["b"]}', '{"a": ["b"]}] more', '{"a": ["b"]}}', '{"a": ["b"]}, {"a": ["c"]}', "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(json_object(F.col("t"), "map<string,array<string>>")).collect()]
    assert found == [{"a": ["b"]}, None, None, None, None, None]
