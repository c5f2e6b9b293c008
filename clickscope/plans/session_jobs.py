"""Session analysis jobs over the stored tables.

Range-driven jobs take an inclusive arrival-date range; task-driven jobs
take a stored task id whose decoded parameters give the range and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import filters, sampling, stats
from clickscope.operators.actions import actions_by_date as _actions_by_date
from clickscope.operators.actions import normalize_actions as _normalize_actions
from clickscope.operators.filters import SessionFilter
from clickscope.operators import sessions as _sessions
from clickscope.operators.sessions import session_rollup as _session_rollup
from clickscope.plans.common import (
    DEFAULT_SESSION_TASK,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    WHOLE_LOG_START,
    range_sessions,
    task,
    task_filtered_sessions,
    task_sessions,
    typed_actions,
)
from clickscope.sources import tables
from clickscope.sources.tasks import decode_task_params, lookup_task


def _tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), *df.columns)


# --- scans and typing -------------------------------------------------------

def scan_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_actions(spark, tables_dir)


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_users(spark, tables_dir)


def task_lookup(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return lookup_task(tables.scan_tasks(spark, tables_dir), task_id)


def task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_task_params(tables.scan_tasks(spark, tables_dir))


def actions_by_date(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                    end_date: str | None = None) -> DataFrame:
    return _actions_by_date(tables.scan_actions(spark, tables_dir), start_date, end_date)


def normalize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_actions(tables.scan_actions(spark, tables_dir))


def session_rollup(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                   end_date: str | None = None) -> DataFrame:
    return _session_rollup(typed_actions(spark, tables_dir, start_date, end_date))


def session_keywords(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                     end_date: str | None = None) -> DataFrame:
    return _sessions.session_keywords(typed_actions(spark, tables_dir, start_date, end_date))


def session_categories(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                       end_date: str | None = None) -> DataFrame:
    return _sessions.session_categories(typed_actions(spark, tables_dir, start_date, end_date))


def session_duration(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                     end_date: str | None = None) -> DataFrame:
    return _sessions.session_duration(typed_actions(spark, tables_dir, start_date, end_date))


def session_steps(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                  end_date: str | None = None) -> DataFrame:
    return _sessions.session_steps(typed_actions(spark, tables_dir, start_date, end_date))


def sessions_with_users(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                        end_date: str | None = None) -> DataFrame:
    return range_sessions(spark, tables_dir, start_date, end_date)


# --- single filters over a date range ---------------------------------------

def filter_age(spark, tables_dir, lo: int | None = 20, hi: int | None = 40,
               start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_age(range_sessions(spark, tables_dir, start_date, end_date), lo, hi)


def filter_professional(spark, tables_dir, professionals=("teacher", "nurse", "driver"),
                        start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_professional(
        range_sessions(spark, tables_dir, start_date, end_date), professionals)


def filter_city(spark, tables_dir, cities=("Elpra", "Xata", "Gorensel"),
                start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_city(range_sessions(spark, tables_dir, start_date, end_date), cities)


def filter_sex(spark, tables_dir, sex: str | None = "female",
               start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_sex(range_sessions(spark, tables_dir, start_date, end_date), sex)


def filter_keywords(spark, tables_dir, keywords=("ix 香", "vel 山", "marwen bri"),
                    start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_keywords(range_sessions(spark, tables_dir, start_date, end_date), keywords)


def filter_categories(spark, tables_dir, category_ids=(1, 2, 3),
                      start_date: str = WHOLE_LOG_START, end_date: str | None = None) -> DataFrame:
    return filters.filter_categories(
        range_sessions(spark, tables_dir, start_date, end_date), category_ids)


# --- task-driven session reports --------------------------------------------

def filter_sessions(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return task_filtered_sessions(spark, tables_dir, task(spark, tables_dir, task_id))


def session_count(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    params = task(spark, tables_dir, task_id)
    return stats.session_count(task_sessions(spark, tables_dir, params), SessionFilter.of(params), task_id)


def visit_length_histogram(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return stats.visit_length_histogram(filter_sessions(spark, tables_dir, task_id), task_id)


def step_length_histogram(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return stats.step_length_histogram(filter_sessions(spark, tables_dir, task_id), task_id)


def session_stats(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return stats.session_stats(filter_sessions(spark, tables_dir, task_id), task_id)


def sessions_per_hour(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return _tag(sampling.sessions_per_hour(filter_sessions(spark, tables_dir, task_id)), task_id)


def sessions_per_day(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    per_hour = sampling.sessions_per_hour(filter_sessions(spark, tables_dir, task_id))
    return _tag(sampling.sessions_per_day(per_hour), task_id)


def sample_quotas(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK,
                  size: int = SAMPLE_SIZE) -> DataFrame:
    per_hour = sampling.sessions_per_hour(filter_sessions(spark, tables_dir, task_id))
    return _tag(sampling.sample_quotas(per_hour, size), task_id)


def _sample(sessions: DataFrame, size: int, seed: int) -> DataFrame:
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(sessions), size)
    return sampling.sample_sessions(sessions, quotas, size, seed)


def sample_sessions(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK,
                    size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return _tag(_sample(filter_sessions(spark, tables_dir, task_id), size, seed), task_id)


def sampled_session_actions(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK,
                            size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    params = task(spark, tables_dir, task_id)
    sample = _sample(task_filtered_sessions(spark, tables_dir, params), size, seed)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    return sampling.session_actions(actions, sample, at_most=size)


def session_detail(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK,
                   size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.session_detail(
        sampled_session_actions(spark, tables_dir, task_id, size, seed), task_id)


def filtered_session_actions(spark, tables_dir, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    params = task(spark, tables_dir, task_id)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    return sampling.session_actions(actions, task_filtered_sessions(spark, tables_dir, params))


# --- whole-log session statistics -------------------------------------------

def daily_session_stats(spark, tables_dir) -> DataFrame:
    return stats.daily_session_stats(range_sessions(spark, tables_dir, WHOLE_LOG_START, None))


def segment_session_stats(spark, tables_dir) -> DataFrame:
    return stats.segment_session_stats(range_sessions(spark, tables_dir, WHOLE_LOG_START, None))
