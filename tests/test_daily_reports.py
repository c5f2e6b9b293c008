"""Daily page conversion, categories per segment, and the jobs' lasting result tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from clickscope.operators import pages
from clickscope.operators.categories import segment_top_categories
from clickscope.plans import task_jobs
from clickscope.streaming import ad_jobs

ROW = ("date date, session_id string, action_time timestamp_ntz, page_id bigint, click_category_id bigint, "
       "order_category_ids array<bigint>, pay_category_ids array<bigint>")


def _row(day, session, minute, page=None, click=None, orders=None, pays=None):
    return dt.date(2026, 6, day), session, dt.datetime(2026, 6, 1, 10, minute), page, click, orders, pays


def test_each_day_converts_on_its_own(spark):
    rows = [_row(1, "a", 0, 1), _row(1, "a", 1, 2), _row(1, "a", 5, 3), _row(1, "b", 0, 1),
            _row(2, "a", 6, 2), _row(2, "c", 0, 1), _row(2, "c", 1, 2), _row(3, "d", 0, 9), _row(4, None, 0, 1)]
    actions = spark.createDataFrame(rows, ROW)
    found = {(r.date.day, r.step): (r.pair_count, r.rate) for r in pages.page_conversion_by_day(actions, [1, 2, 3], 7).collect()}
    assert found == {(1, 1): (1, 0.5), (1, 2): (1, 1.0), (2, 1): (1, 1.0), (2, 2): (0, 0.0), (3, 1): (0, None), (3, 2): (0, None)}
    for day in (1, 2, 3):
        alone = pages.page_conversion(actions.where(F.dayofmonth("date") == day), [1, 2, 3], 7).collect()
        assert {(day, r.step): (r.pair_count, r.rate) for r in alone} == {k: v for k, v in found.items() if k[0] == day}


def test_segments_rank_their_own_categories(spark):
    rows = [_row(1, "a", 0, 1, 5), _row(1, "a", 0, 1, 5), _row(1, "b", 0, 1, 6, None, None), _row(1, "b", 1, 1, None, [5, 5], [6]),
            _row(1, "c", 0, 1, 7), _row(1, "lost", 0, 1, 8)]
    sessions = spark.createDataFrame([("a", 31, "male"), ("b", 39, "male"), ("c", None, None)], "session_id string, age int, sex string")
    found = [tuple(r) for r in segment_top_categories(spark.createDataFrame(rows, ROW), sessions).collect()]
    assert Counter(found) == Counter([(30, "male", 5, 2, 2, 0, 1), (30, "male", 6, 1, 0, 1, 2), (None, None, 7, 1, 0, 0, 1)])
    assert segment_top_categories(spark.createDataFrame(rows, ROW), sessions, 1).count() == 2


def test_skipped_tasks_are_kept_as_a_table(spark, odd_dir, scratch):
    for _ in range(2):  # the second report replaces the first
        task_jobs.all_session_tasks(spark, odd_dir, store_root=scratch)
    skipped = spark.read.parquet(f"{scratch}/{task_jobs.SKIPPED_TABLE}")
    expected = task_jobs.run_all_session_tasks(spark, odd_dir).skipped
    assert skipped.count() == expected.count() > 0
    assert {r.reason for r in skipped.select("reason").collect()} <= {"not a session task", "invalid parameters"}


def test_a_backfill_replaces_one_day_of_the_live_table(spark, sf001, scratch):
    job = ad_jobs.AdRealtimeJob(spark, f"{scratch}/tables", 5)
    job.run_available(sf001, f"{scratch}/checkpoints")
    before = {tuple(r) for r in job.stats().collect()}
    job.store.replace("ad_stat", spark.createDataFrame([], job.stats().schema), "date", ad_jobs.DEFAULT_BACKFILL_DAY)
    assert {tuple(r) for r in job.stats().collect()} < before
    ad_jobs.ad_click_daily_batch(spark, sf001, store_root=f"{scratch}/tables")
    assert {tuple(r) for r in job.stats().collect()} == before
