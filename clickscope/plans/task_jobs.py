"""Stored-task jobs that write task-tagged result tables.

Each job reads and validates its task first and fails before writing
anything when the task is missing or unusable. Results go to a
:class:`~clickscope.sources.results.ResultStore`; writing a task again
replaces exactly that task's rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.buckets import half_up_share, ratio_columns
from clickscope.operators import pages, products, sampling, stats
from clickscope.operators.actions import actions_by_date, normalize_actions
from clickscope.operators.filters import SessionFilter, filter_sessions, task_filter_condition
from clickscope.operators.sessions import USER_ATTRIBUTES, by_session, seconds_between
from clickscope.operators.task_index import candidate_sessions
from clickscope.plans.common import (
    DEFAULT_PAGE_TASK,
    DEFAULT_PRODUCT_TASK,
    DEFAULT_SESSION_TASK,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    result_store,
    task,
    task_sessions,
    typed_actions,
)
from clickscope.runtime import shared_dir
from clickscope.sources import tables
from clickscope.sources.tasks import TaskError, decode_task_params

_log = logging.getLogger(__name__)

STATS_TABLE = "session_aggr_stat"
SAMPLE_TABLE = "session_random_extract"
DETAIL_TABLE = "session_detail"
CONVERSION_TABLE = "page_split_convert_rate"
AREA_TOP_TABLE = "area_top3_product"
SKIPPED_TABLE = "skipped_tasks"
STATUS_TABLE = "task_status"

STATS_COLUMNS = ["task_id", "session_count", *ratio_columns()]
SAMPLE_COLUMNS = ["task_id", "session_id", "start_time", "search_keywords", "click_category_ids"]
DETAIL_COLUMNS = [
    "task_id", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids",
]
CONVERSION_COLUMNS = ["task_id", "convert_rate"]
AREA_TOP_COLUMNS = [
    "task_id", "area", "area_level", "product_id", "city_infos", "click_count",
    "product_name", "product_status",
]


def _tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), *df.columns)


def _stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result reused by several writes: a reliable
    checkpoint in the shared folder, so a lost executor does not force the
    whole roll-up to run again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _sample_detail(spark: SparkSession, tables_dir: str, params, sample: DataFrame, size: int) -> DataFrame:
    """Detail rows of a task's sample. The raw log is cut to the sampled
    sessions before its texts are parsed, which costs more than reading them."""
    raw = actions_by_date(tables.scan_actions(spark, tables_dir), params.start_text, params.end_text)
    return sampling.session_detail(normalize_actions(sampling.session_actions(raw, sample, at_most=size)), params.task_id)


@dataclass
class SessionTaskResult:
    stats: DataFrame
    sample: DataFrame
    detail: DataFrame


def run_session_task(spark: SparkSession, tables_dir: str, task_id: int, store_root: str | None = None,
                     size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> SessionTaskResult:
    """Run one session task end to end and write its three result tables."""
    params = task(spark, tables_dir, task_id)
    store = result_store(spark, store_root)
    sessions = _stable(filter_sessions(task_sessions(spark, tables_dir, params), SessionFilter.of(params)))
    store.replace_task(STATS_TABLE, stats.session_stats(sessions, task_id), task_id)

    quotas = sampling.sample_quotas(sampling.sessions_per_hour(sessions), size)
    sample = _stable(sampling.sample_sessions(sessions, quotas, size, seed))
    store.replace_task(SAMPLE_TABLE, _tag(sampling.session_sample_text(sample), task_id), task_id)

    store.replace_task(DETAIL_TABLE, _stable(_sample_detail(spark, tables_dir, params, sample, size)), task_id)
    return SessionTaskResult(
        stats=store.read_task(STATS_TABLE, STATS_COLUMNS, task_id),
        sample=store.read_task(SAMPLE_TABLE, SAMPLE_COLUMNS, task_id),
        detail=store.read_task(DETAIL_TABLE, DETAIL_COLUMNS, task_id),
    )


def session_task(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                 store_root: str | None = None) -> DataFrame:
    """The statistics row of one session task, after writing all its tables."""
    return run_session_task(spark, tables_dir, task_id, store_root).stats


def sink_session_stats(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                       store_root: str | None = None) -> DataFrame:
    """Write a task's statistics row and read it back."""
    params = task(spark, tables_dir, task_id)
    store = result_store(spark, store_root)
    sessions = filter_sessions(task_sessions(spark, tables_dir, params), SessionFilter.of(params))
    store.replace_task(STATS_TABLE, stats.session_stats(sessions, task_id), task_id)
    return store.read_task(STATS_TABLE, STATS_COLUMNS, task_id)


def _task_sample(spark, tables_dir, params, size, seed):
    sessions = filter_sessions(task_sessions(spark, tables_dir, params), SessionFilter.of(params))
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(sessions), size)
    return sampling.sample_sessions(sessions, quotas, size, seed)


def sink_session_sample(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                        store_root: str | None = None, size: int = SAMPLE_SIZE,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Write a task's sampled sessions in text form and read them back."""
    params = task(spark, tables_dir, task_id)
    store = result_store(spark, store_root)
    sample = _task_sample(spark, tables_dir, params, size, seed)
    store.replace_task(SAMPLE_TABLE, _tag(sampling.session_sample_text(sample), task_id), task_id)
    return store.read_task(SAMPLE_TABLE, SAMPLE_COLUMNS, task_id)


def sink_session_detail(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                        store_root: str | None = None, size: int = SAMPLE_SIZE,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Write the detail rows of a task's sample and read them back."""
    params = task(spark, tables_dir, task_id)
    store = result_store(spark, store_root)
    sample = _task_sample(spark, tables_dir, params, size, seed)
    store.replace_task(DETAIL_TABLE, _sample_detail(spark, tables_dir, params, sample, size), task_id)
    return store.read_task(DETAIL_TABLE, DETAIL_COLUMNS, task_id)


def table_append(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                 store_root: str | None = None) -> DataFrame:
    """Write a task's statistics row to the result folder, replacing that
    task's earlier row, and return the whole table (all tasks)."""
    sink_session_stats(spark, tables_dir, task_id, store_root)
    return result_store(spark, store_root).read(STATS_TABLE, STATS_COLUMNS)


# --- every session task in one batch ------------------------------------------------

@dataclass
class AllTasksResult:
    stats: DataFrame
    skipped: DataFrame


def session_days(actions: DataFrame) -> DataFrame:
    """Partial session roll-up per (arrival date, session): the form from
    which any date range's sessions are combined without rescanning."""
    return by_session(actions, "date").groupBy("date", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("kw"),
        F.collect_set("click_category_id").alias("cat"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("steps"),
    )


def run_all_session_tasks(spark: SparkSession, tables_dir: str) -> AllTasksResult:
    """Statistics rows of every valid session task, computed together.

    The log is rolled up once per (day, session) and stored. An index from
    filter values to tasks finds the sessions that each task can keep, and only
    those are merged for it, from day rows instead of raw actions. All filters
    are then evaluated against each task's own parameter columns.
    """
    decoded = decode_task_params(tables.scan_tasks(spark, tables_dir))
    keep = (F.col("task_type") == "session") & F.col("valid")
    chosen = decoded.where(keep)
    skipped = decoded.where(~F.coalesce(keep, F.lit(False))).select(
        "task_id",
        F.when(F.col("task_type") != "session", F.lit("not a session task"))
        .otherwise(F.lit("invalid parameters")).alias("reason"),
    )

    actions = normalize_actions(tables.scan_actions(spark, tables_dir))
    days = _stable(session_days(actions))
    # The log's days straight from the date column (a one-column scan folded
    # map-side), not from the (day, session) roll-up. Each task's range, clamped to
    # the log's first and last day, is expanded into its days and matched to
    # the log's days by an equi-join on date.
    log_days = actions.select("date").distinct()
    first_day, last_day = log_days.agg(F.min("date"), F.max("date")).first()
    first_lit, last_lit = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    spans = chosen.select(
        "task_id", "keywords", "category_ids", "cities", "professionals", "sex",
        F.greatest(F.col("start_date"), first_lit).alias("_from"),
        F.least(F.coalesce(F.col("end_date"), last_lit), last_lit).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    task_days = spans.withColumn("date", F.explode(F.sequence("_from", "_to"))).join(log_days, "date")
    users = tables.scan_users(spark, tables_dir).select("user_id", *USER_ATTRIBUTES)
    pairs = candidate_sessions(days, users, task_days).join(spans.select("task_id", "_from", "_to"), "task_id")
    per_task = days.join(pairs, "session_id").where(F.col("date").between(F.col("_from"), F.col("_to"))).groupBy("task_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kw")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cat")))).alias("click_category_ids"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("steps").cast("bigint").alias("step_length"),
    ).withColumn("visit_length", seconds_between(F.col("start_time"), F.col("end_time")))
    with_users = per_task.join(users, "user_id")
    # An equi-join on task_id: the planner broadcasts the task rows when their
    # measured size allows and shuffles both sides otherwise.
    params = chosen.alias("t")
    filtered = with_users.alias("s").join(params, F.col("s.task_id") == F.col("t.task_id")).where(
        task_filter_condition("t")
    ).select("s.*")
    counts = stats.bucket_counts(filtered, "task_id")
    every = chosen.select("task_id").join(counts, "task_id", "left").fillna(0)
    result = stats.stats_from_counts(every, "task_id")
    return AllTasksResult(stats=result, skipped=skipped)


def all_session_tasks(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """One statistics row per valid session task. The skipped tasks and why
    they were skipped are written to the result table ``skipped_tasks``, in
    which each run day's report replaces an earlier one of that day."""
    result = run_all_session_tasks(spark, tables_dir)
    today = dt.date.today().isoformat()
    result_store(spark, store_root).replace(SKIPPED_TABLE, result.skipped.withColumn("run_day", F.lit(today)), "run_day", today)
    return result.stats


# --- page and product tasks --------------------------------------------------------

def _format_rate(count, denominator):
    """The exact fraction rounded half-up to two decimals and printed with
    two decimals; a zero denominator prints 0.00."""
    share = F.coalesce(half_up_share(count, denominator), F.lit(0.0))
    return share.cast("decimal(20,2)").cast("string")


def page_conversion_task(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_PAGE_TASK,
                         store_root: str | None = None) -> DataFrame:
    """One-step conversion along a task's page flow, written as one text row
    ``p1_p2=r1|p2_p3=r2|...``."""
    params = task(spark, tables_dir, task_id)
    flow = list(params.target_page_flow or ())
    if len(flow) < 2:
        raise TaskError(f"task {task_id}: needs a target page flow of at least two pages")
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    steps = pages.page_conversion_steps(actions, flow).withColumn("task_id", F.lit(task_id).cast("bigint"))
    text = steps.groupBy("task_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(
                    "step",
                    F.concat(F.col("from_page").cast("string"), F.lit("_"), F.col("to_page").cast("string"),
                             F.lit("="), _format_rate(F.col("pair_count"), F.col("denominator"))).alias("text"),
                ))),
                lambda s: s["text"],
            ),
            "|",
        ).alias("convert_rate")
    )
    store = result_store(spark, store_root)
    store.replace_task(CONVERSION_TABLE, _stable(text), task_id)
    return store.read_task(CONVERSION_TABLE, CONVERSION_COLUMNS, task_id)


def area_top_products_task(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_PRODUCT_TASK,
                           store_root: str | None = None) -> DataFrame:
    """The three most-clicked products per area in a task's date range,
    written as task-tagged rows."""
    params = task(spark, tables_dir, task_id)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    clicks = products.area_product_clicks(actions, tables.scan_cities(spark, tables_dir))
    top = _tag(products.area_top_products(clicks, tables.scan_products(spark, tables_dir)), task_id)
    store = result_store(spark, store_root)
    store.replace_task(AREA_TOP_TABLE, _stable(top), task_id)
    return store.read_task(AREA_TOP_TABLE, AREA_TOP_COLUMNS, task_id)


# --- all waiting tasks ---------------------------------------------------------------

# What runs a task of each type and which result tables it writes.
TASK_JOBS = {
    "session": (session_task, (STATS_TABLE, SAMPLE_TABLE, DETAIL_TABLE)),
    "page": (page_conversion_task, (CONVERSION_TABLE,)),
    "product": (area_top_products_task, (AREA_TOP_TABLE,)),
}


# Tasks that run side by side. While one writes or plans, or its last rows are computed, the others keep the cluster busy.
TASKS_AT_ONCE = 4


def _run_waiting(spark: SparkSession, tables_dir: str, store_root: str | None, task_id: int, task_type: str) -> tuple[int, str, str, int]:
    """Run one waiting task, record how it ended and return its row of the report."""
    store, status, rows = result_store(spark, store_root), "failed", 0
    try:
        if task_type not in TASK_JOBS:
            raise TaskError(f"task {task_id}: no job runs tasks of type '{task_type}'")
        run, written = TASK_JOBS[task_type]
        run(spark, tables_dir, task_id, store_root)
        rows = sum(store.read_task(table, ["task_id"], task_id).count() for table in written)
        status = "finished"
    except Exception:  # whatever stops one task must not stop the others
        _log.exception("task %s failed", task_id)
    store.replace_task(STATUS_TABLE, spark.createDataFrame([(status, task_id)], "task_status string, task_id bigint"), task_id)
    return task_id, task_type, status, rows


def pending_tasks_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run every stored task whose status is 'created' and report how each ended.

    A few tasks run side by side and share the cluster; only their writes to
    one result table take turns. One that fails is logged and marked as
    failed, and the others go on; its own result tables may keep what an
    earlier run wrote. The new status goes to the result table
    ``task_status`` as soon as a task ends, so a job that is cut off leaves a
    true record, and running it again replaces the same rows.
    """
    waiting = tables.scan_tasks(spark, tables_dir).where(F.col("task_status") == "created").select("task_id", "task_type")
    tasks = waiting.distinct().orderBy("task_id").collect()
    root = result_store(spark, store_root).root
    run = inheritable_thread_target(spark)(lambda row: _run_waiting(spark, tables_dir, root, *row))
    with ThreadPoolExecutor(TASKS_AT_ONCE) as pool:
        ended = list(pool.map(run, tasks))
    return spark.createDataFrame(ended, "task_id bigint, task_type string, task_status string, result_rows bigint")
