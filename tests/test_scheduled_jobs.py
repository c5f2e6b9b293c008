"""The daily report kept from loads, and the runner of waiting tasks."""

import threading

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickscope.operators.actions import NORMALIZED_ACTIONS_SQL
from clickscope.operators.stats import DAILY_REPORT_SQL
from clickscope.plans import load_jobs, session_jobs, task_jobs
from clickscope.runtime import table_path
from clickscope.sources.results import ResultStore

from .helpers import duckdb_rows, normalize, spark_rows

WHOLE = NORMALIZED_ACTIONS_SQL.format(start="", end="9999-12-31")


def test_report_does_not_depend_on_how_days_are_loaded(spark, odd_dir, scratch):
    want = normalize(duckdb_rows(odd_dir, DAILY_REPORT_SQL.format(actions=WHOLE)))
    for start, end in (("2026-06-20", None), ("", "2026-06-07"), ("2026-06-05", "2026-06-19"), ("2026-06-05", "2026-06-06")):
        report = load_jobs.daily_report_job(spark, odd_dir, start, end, store_root=f"{scratch}/parts")
    assert normalize(spark_rows(report)) == want
    assert normalize(spark_rows(load_jobs.daily_report_job(spark, odd_dir, store_root=f"{scratch}/whole"))) == want


def test_a_reload_takes_back_rows_that_are_gone(spark, odd_dir, scratch):
    load_jobs.daily_report_job(spark, odd_dir, store_root=f"{scratch}/store")
    actions = spark.read.parquet(table_path(odd_dir, "visit_actions"))
    left = actions.where("date != '2026-06-10' OR session_id > '8'")
    left.write.parquet(table_path(f"{scratch}/tables", "visit_actions"))
    report = load_jobs.update_daily_report(spark, f"{scratch}/tables", f"{scratch}/store", "2026-06-10", "2026-06-10")
    counted = left.where(F.col("session_id").isNotNull())
    fresh = load_jobs.daily_report_job(spark, f"{scratch}/tables", store_root=f"{scratch}/fresh")
    assert normalize(spark_rows(report)) == normalize(spark_rows(fresh)) and counted.count()


def test_waiting_tasks_run_and_fail_alone(spark, sf001, odd_dir, scratch):
    for name in ("visit_actions", "shop_users", "city_areas", "catalog_products"):
        spark.read.parquet(table_path(odd_dir, name)).write.parquet(table_path(f"{scratch}/tables", name))
    stored = pq.read_table(table_path(sf001, "analysis_requests")).to_pylist()
    chosen = [next(r for r in stored if r["task_status"] == "created" and r["task_type"] == t) for t in ("session", "page", "product")]
    changes = [{}, {}, {}, {"task_id": 91, "task_param": "{"}, {"task_id": 92, "task_type": "other"}, {"task_id": 93, "task_status": "running"}]
    rows = [{**chosen[k % 3], **change} for k, change in enumerate(changes)]
    spark.createDataFrame(rows, spark.read.parquet(table_path(sf001, "analysis_requests")).schema).write.parquet(
        table_path(f"{scratch}/tables", "analysis_requests"))
    results = f"{scratch}/results"
    first = normalize(spark_rows(task_jobs.pending_tasks_job(spark, f"{scratch}/tables", results)))
    found = {r[0]: r[1:] for r in first}
    assert {k: v[1] for k, v in found.items()} == {**{r["task_id"]: "finished" for r in chosen}, 91: "failed", 92: "failed"}
    assert found[91][2] == found[92][2] == 0 and found[chosen[1]["task_id"]] == ("page", "finished", 1)
    store = ResultStore(spark, results)
    session = chosen[0]["task_id"]
    alone = session_jobs.session_stats(spark, f"{scratch}/tables", session)
    assert normalize(spark_rows(store.read_task(task_jobs.STATS_TABLE, task_jobs.STATS_COLUMNS, session))) == normalize(spark_rows(alone))
    assert normalize(spark_rows(task_jobs.pending_tasks_job(spark, f"{scratch}/tables", results))) == first
    status = dict(spark_rows(store.read(task_jobs.STATUS_TABLE, ["task_id", "task_status"])))
    assert status == {k: v[1] for k, v in found.items()}


def test_waiting_tasks_run_side_by_side(spark, sf001, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def run(spark, tables_dir, task_id, store_root):
        both.wait()  # passes only while another task runs
        rows = spark.range(task_id).select("id", F.lit(task_id).cast("long").alias("task_id"))
        ResultStore(spark, store_root).replace_task("made", rows, task_id)

    monkeypatch.setattr(task_jobs, "TASK_JOBS", {"page": (run, ("made",))})
    stored = spark.read.parquet(table_path(sf001, "analysis_requests")).limit(1).drop("task_id", "task_type", "task_status")
    stored.crossJoin(spark.range(1, 9).select(F.col("id").alias("task_id"), F.lit("page").alias("task_type"), F.lit("created").alias("task_status"))
                     ).write.parquet(table_path(f"{scratch}/tables", "analysis_requests"))
    found = spark_rows(task_jobs.pending_tasks_job(spark, f"{scratch}/tables", f"{scratch}/results"))
    assert sorted(found) == [(k, "page", "finished", k) for k in range(1, 9)]
    assert ResultStore(spark, f"{scratch}/results").read("made", ["id"]).count() == 36


def test_each_sink_writes_what_it_returns(spark, odd_dir, scratch):
    for job, table, columns in (
        (task_jobs.sink_session_stats, task_jobs.STATS_TABLE, task_jobs.STATS_COLUMNS),
        (task_jobs.sink_session_sample, task_jobs.SAMPLE_TABLE, task_jobs.SAMPLE_COLUMNS),
        (task_jobs.sink_session_detail, task_jobs.DETAIL_TABLE, task_jobs.DETAIL_COLUMNS),
    ):
        rows = spark_rows(job(spark, odd_dir, 2, scratch))
        assert rows and {r[0] for r in rows} == {2}
        assert normalize(rows) == normalize(spark_rows(spark.read.parquet(f"{scratch}/{table}").select(columns)))
    whole = task_jobs.run_session_task(spark, odd_dir, 2, f"{scratch}/whole")
    assert normalize(rows) == normalize(spark_rows(whole.detail))
    task_jobs.table_append(spark, odd_dir, 26, scratch)
    assert {r.task_id for r in task_jobs.table_append(spark, odd_dir, 2, scratch).collect()} == {2, 26}
