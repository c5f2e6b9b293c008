"""Task jobs, result tables and streams: writes, reruns, restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickscope.operators.task_index import candidate_sessions
from clickscope.plans import load_jobs, session_jobs, task_jobs
from clickscope.sources.results import ResultStore
from clickscope.sources.tasks import TaskError
from clickscope.streaming import ad_jobs, session_stream

from .helpers import normalize, spark_rows


def test_session_task_writes_and_rerun_replaces(spark, sf001, scratch):
    first = task_jobs.run_session_task(spark, sf001, 2, scratch)
    stats, sample, detail = (normalize(spark_rows(df)) for df in (first.stats, first.sample, first.detail))
    again = task_jobs.run_session_task(spark, sf001, 2, scratch)
    assert normalize(spark_rows(again.stats)) == stats
    assert normalize(spark_rows(again.sample)) == sample
    assert normalize(spark_rows(again.detail)) == detail
    assert stats == normalize(spark_rows(session_jobs.session_stats(spark, sf001, 2)))
    # Detail rows equal the summed step counts of the sampled sessions.
    rolled = session_jobs.session_rollup(spark, sf001, "2026-06-03", "2026-06-04")
    steps = rolled.join(again.sample.select("session_id"), "session_id").agg(F.sum("step_length")).first()[0]
    assert len(detail) == steps
    task_jobs.run_session_task(spark, sf001, 26, scratch)
    store = ResultStore(spark, scratch)
    assert store.read(task_jobs.STATS_TABLE, task_jobs.STATS_COLUMNS).count() == 2


def test_rerun_with_empty_result_clears_old_rows(spark, scratch):
    store = ResultStore(spark, scratch)
    rows = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "task_id bigint, v string")
    store.replace_task("t", rows.where("task_id = 7"), 7)
    store.replace_task("t", rows.where("task_id = 8"), 8)
    store.replace_task("t", rows.where("task_id = 7").limit(0), 7)
    assert sorted(r.v for r in store.read("t", ["task_id", "v"]).collect()) == ["c"]


def test_replacing_many_tags_leaves_the_others(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "date string, v int")
    store = ResultStore(spark, scratch)
    store.replace_many("t", rows, "date", ["a", "b", "c"])
    store.replace_many("t", rows.where("date = 'b'").withColumn("v", F.lit(9)), "date", ["b", "c"])
    assert sorted(map(tuple, store.read("t", ["date", "v"]).collect())) == [("a", 1), ("b", 9)]


def test_missing_or_invalid_task_fails_without_writing(spark, sf001, scratch):
    for task_id in (999, 9, 14):
        with pytest.raises(TaskError):
            task_jobs.run_session_task(spark, sf001, task_id, scratch)
    assert not os.path.exists(f"{scratch}/{task_jobs.STATS_TABLE}")
    with pytest.raises(TaskError):
        task_jobs.page_conversion_task(spark, sf001, 2, scratch)  # has no page flow


def test_all_tasks_equal_single_task_runs(spark, sf001):
    result = task_jobs.run_all_session_tasks(spark, sf001)
    together = {r.task_id: tuple(r) for r in result.stats.collect()}
    skipped = {r.task_id for r in result.skipped.collect()}
    assert {9, 14} <= skipped and 3 in skipped
    for task_id in (1, 5, 10, 13, 17, 22, 33):
        alone = tuple(session_jobs.session_stats(spark, sf001, task_id).collect()[0])
        assert together[task_id] == alone


def test_tasks_take_only_sessions_with_their_values(spark):
    days = spark.createDataFrame([
        ("d1", "a", 1, ["tea"], [5]), ("d2", "a", 1, [], []), ("d1", "b", 2, ["ink"], []), ("d2", "c", None, ["tea"], [6]), ("d2", "d", 9, [], [6]),
    ], "date string, session_id string, user_id bigint, kw array<string>, cat array<bigint>")
    users = spark.createDataFrame([(1, 30, "cook", "Rome", "f"), (2, 40, "poet", "Oslo", None)],
                                  "user_id bigint, age int, professional string, city string, sex string")
    tasks = spark.createDataFrame([
        ("d1", 1, ["tea", "tea"], None, ["Oslo"], None, None), ("d2", 2, None, [6], None, None, None), ("d1", 3, None, None, ["Oslo", "Bern"], None, "f"),
        ("d2", 4, None, None, None, ["cook"], None), ("d2", 5, None, None, None, None, "f"), ("d1", 6, None, None, None, None, None), ("d1", 7, [], None, None, None, None),
    ], "date string, task_id bigint, keywords array<string>, category_ids array<bigint>, cities array<string>, professionals array<string>, sex string")
    found = sorted(tuple(r) for r in candidate_sessions(days, users, tasks).collect())
    assert found == [(1, "a"), (2, "c"), (2, "d"), (3, "b"), (4, "a"), (5, "a"), (6, "a"), (6, "b")]


def test_page_conversion_text(spark, sf001, scratch):
    row = task_jobs.page_conversion_task(spark, sf001, 3, scratch).collect()[0]
    parts = row.convert_rate.split("|")
    assert [p.split("=")[0] for p in parts] == ["1_2", "2_3", "3_4", "4_5"]
    assert all(len(p.split("=")[1].split(".")[1]) == 2 for p in parts)


def test_load_day_replaces_its_partition(spark, sf001, scratch):
    a = load_jobs.load_day(spark, sf001, "2026-06-10", scratch)
    reasons = {r for row in a.quarantine.select("reasons").collect() for r in row.reasons}
    assert "bad_action_time" in reasons
    b = load_jobs.load_day(spark, sf001, "2026-06-11", scratch)
    n10, n11 = a.typed.count(), b.typed.count()
    load_jobs.load_day(spark, sf001, "2026-06-10", scratch)
    store = ResultStore(spark, scratch)
    whole = store.read(load_jobs.TYPED_TABLE, ["date", "session_id"])
    assert whole.where("date = '2026-06-10'").count() == n10
    assert whole.where("date = '2026-06-11'").count() == n11


def test_click_stream_equals_batch(spark, sf001, scratch):
    streamed = ad_jobs.run_click_stream(spark, sf001, f"{scratch}/out").clicks()
    assert normalize(spark_rows(streamed)) == normalize(spark_rows(ad_jobs.batch_clicks(spark, sf001)))


def test_click_repeated_a_month_later_counts_once_without_state(spark, scratch):
    june, july = 1_780_000_000_000, 1_783_000_000_000
    feeds = [
        [f"{june} P C 1 7", f"{june} P C 1 7", f" {june + 1}  P C 1 7 ", "bad"],
        [f"{july} P C 1 7", f"{june} P C 1 7", f"{june} P C 2 7"],
        [f"{july} P C 1 7", f"{june + 1} P C 1 7"],
    ]
    wanted = {(june, 1), (june + 1, 1), (july, 1), (june, 2)}
    for number, messages in enumerate(feeds):
        rows = [(0, at, None, text) for at, text in enumerate(messages)]
        spark.createDataFrame(rows, "log_partition int, log_offset bigint, received_at timestamp, message string").coalesce(
            1).write.mode("append").parquet(f"{scratch}/feed")
        # Any streaming DataFrame with the feed's columns will do.
        feed = spark.readStream.schema(spark.read.parquet(f"{scratch}/feed").schema).parquet(f"{scratch}/feed")
        queries, out = ad_jobs.start_click_stream(spark, feed, f"{scratch}/out", f"{scratch}/ckpt")
        for query in queries:
            query.awaitTermination()
        assert not any(p["stateOperators"] for p in queries[0].recentProgress)
    found = out.clicks().select(F.unix_millis("ts"), "user_id").collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert out.quarantine(spark).count() == 1
    # A batch that runs again after a failure leaves the log as it was.
    again = spark.createDataFrame([(july,), (june,)], "ms bigint").select(
        F.timestamp_millis("ms").alias("ts"), F.lit("P").alias("province"), F.lit("C").alias("city"),
        F.when(F.col("ms") == july, 1).otherwise(2).cast("bigint").alias("user_id"), F.lit(7).cast("bigint").alias("ad_id"))
    assert len(out.log.add(again, 1)) == 2 and out.clicks().count() == len(wanted)


def _split_table(src: str, dest: str, name: str, pieces: int) -> list[str]:
    """Write the rows of one stored table as several files (arrival order)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = f"{dest}/{name}_{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_realtime_job_restart_matches_batch(spark, sf001, scratch):
    stage, feed = f"{scratch}/stage", f"{scratch}/feed"
    files = _split_table(sf001, stage, "ad_click_feed", 3)
    os.makedirs(feed)
    job = ad_jobs.AdRealtimeJob(spark, f"{scratch}/tables", threshold=3)
    os.rename(files[0], f"{feed}/{os.path.basename(files[0])}")
    job.run_available(feed, f"{scratch}/ckpt", files_per_trigger=1)
    # A new job object on the same checkpoint and tables continues the stream.
    job = ad_jobs.AdRealtimeJob(spark, f"{scratch}/tables", threshold=3)
    for f in files[1:]:
        os.rename(f, f"{feed}/{os.path.basename(f)}")
    job.run_available(feed, f"{scratch}/ckpt", files_per_trigger=1)
    assert normalize(spark_rows(job.stats())) == normalize(spark_rows(ad_jobs.ad_stats(spark, sf001, 3)))
    assert normalize(spark_rows(job.blacklist())) == normalize(
        spark_rows(ad_jobs.ads.blacklist(ad_jobs.ad_user_clicks(spark, sf001), 3)))
    assert normalize(spark_rows(job.user_clicks())) == normalize(spark_rows(ad_jobs.ad_user_clicks(spark, sf001)))
    assert normalize(spark_rows(job.province_top())) == normalize(spark_rows(ad_jobs.ad_province_top(spark, sf001, 3)))
    assert normalize(spark_rows(job.trend())) == normalize(spark_rows(ad_jobs.ad_click_trend(spark, sf001, 3)))


def test_session_stream_restart_matches_batch(spark, sf001, scratch):
    stage, logdir = f"{scratch}/stage", f"{scratch}/log"
    files = _split_table(sf001, stage, "visit_actions", 4)
    os.makedirs(logdir)
    job = session_stream.SessionRollupStream(spark, f"{scratch}/tables")
    for f in files[:2]:
        os.rename(f, f"{logdir}/{os.path.basename(f)}")
    job.start(logdir, f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.rename(f, f"{logdir}/{os.path.basename(f)}")
    job.start(logdir, f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    want = session_jobs.session_rollup(spark, sf001)
    assert normalize(spark_rows(job.current())) == normalize(spark_rows(want))
