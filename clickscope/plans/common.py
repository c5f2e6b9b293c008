"""Inputs and defaults shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators.actions import typed_actions_in_range
from clickscope.operators.filters import SessionFilter, filter_sessions
from clickscope.operators.sessions import session_rollup, sessions_with_users
from clickscope.runtime import shared_dir
from clickscope.sources.results import ResultStore
from clickscope.sources.tables import scan_actions, scan_tasks, scan_users
from clickscope.sources.tasks import TaskParams, load_task

# Default range of the range-driven jobs: the whole stored log (a start
# before any arrival day and no end).
WHOLE_LOG_START = ""

# Default task of the task-driven example runs: a two-day session task, so
# the stratified sample is not empty (see sample_quotas).
DEFAULT_SESSION_TASK = 2
DEFAULT_PAGE_TASK = 3
DEFAULT_PRODUCT_TASK = 4

# Default size and seed of the session sample.
SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def result_store(spark: SparkSession, store_root: str | None = None) -> ResultStore:
    """The result tables folder: ``store_root`` or ``results`` in the shared folder."""
    return ResultStore(spark, store_root or f"{shared_dir(spark)}/results")


def task(spark: SparkSession, tables_dir: str, task_id: int, task_type: str | None = None) -> TaskParams:
    return load_task(scan_tasks(spark, tables_dir), task_id, task_type)


def typed_actions(spark: SparkSession, tables_dir: str, start_date: str, end_date: str | None) -> DataFrame:
    return typed_actions_in_range(scan_actions(spark, tables_dir), start_date, end_date)


def range_sessions(spark: SparkSession, tables_dir: str, start_date: str, end_date: str | None) -> DataFrame:
    """Sessions with user attributes for an arrival-date range."""
    rolled = session_rollup(typed_actions(spark, tables_dir, start_date, end_date))
    return sessions_with_users(rolled, scan_users(spark, tables_dir))


def task_sessions(spark: SparkSession, tables_dir: str, params: TaskParams) -> DataFrame:
    """Sessions with user attributes for a task's date range (unfiltered)."""
    return range_sessions(spark, tables_dir, params.start_text, params.end_text)


def task_filtered_sessions(spark: SparkSession, tables_dir: str, params: TaskParams) -> DataFrame:
    return filter_sessions(task_sessions(spark, tables_dir, params), SessionFilter.of(params))
