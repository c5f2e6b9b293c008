"""Daily ingestion of the raw action log into a typed, date-partitioned store."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.parse import has_bad_id_piece, parse_action_time
from clickscope.operators.actions import ID_LIST_COLUMNS, actions_by_date, normalize_actions
from clickscope.operators.stats import DAILY_REPORT_COLUMNS, daily_report
from clickscope.plans.common import WHOLE_LOG_START
from clickscope.runtime import shared_dir
from clickscope.sources.results import ResultStore
from clickscope.sources.tables import scan_actions

TYPED_TABLE = "typed_actions"
QUARANTINE_TABLE = "action_quarantine"
ACTION_DAYS_TABLE = "action_days"
REPORT_TABLE = "daily_report"

# Default day of the example load.
DEFAULT_LOAD_DAY = "2026-06-15"


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be fully used, each with its reasons (an array of
    ``null_session_id``, ``bad_action_time`` and ``bad_id_list:<column>``)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("session_id").isNull(), F.lit("null_session_id")),
        F.when(parse_action_time(F.col("action_time")).isNull(), F.lit("bad_action_time")),
        *[F.when(has_bad_id_piece(F.col(c)), F.lit(f"bad_id_list:{c}")) for c in ID_LIST_COLUMNS],
    ))
    return raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)


@dataclass
class LoadResult:
    typed: DataFrame
    quarantine: DataFrame


def load_day(spark: SparkSession, tables_dir: str, day: str, store_root: str) -> LoadResult:
    """Load arrival day ``day``: typed rows into partition ``date=day`` of the
    typed store and unusable rows, with reasons, into the quarantine; a
    reload replaces that day in both and touches no other day."""
    raw = actions_by_date(scan_actions(spark, tables_dir), day, day)
    store = ResultStore(spark, store_root)
    typed = normalize_actions(raw).withColumn("date", F.col("date").cast("string"))
    store.replace(TYPED_TABLE, typed, "date", day)
    store.replace(QUARANTINE_TABLE, quarantine_reasons(raw), "date", day)
    typed_back = store.read_tag(TYPED_TABLE, typed.columns, "date", day).withColumn(
        "date", F.to_date("date"))
    quarantine_back = store.read_tag(QUARANTINE_TABLE, [*raw.columns, "reasons"], "date", day)
    return LoadResult(typed=typed_back, quarantine=quarantine_back)


def load_action_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LOAD_DAY,
                    store_root: str | None = None) -> DataFrame:
    """The typed rows of one loaded day, read back from the store."""
    root = store_root or f"{shared_dir(spark)}/action_store"
    return load_day(spark, tables_dir, day, root).typed


def update_daily_report(spark: SparkSession, tables_dir: str, store_root: str, start_date: str = WHOLE_LOG_START,
                        end_date: str | None = None) -> DataFrame:
    """Load arrival days into the typed store and bring the daily report up to date from it.

    A row counts on the day of its action, which may lie before the day it
    arrived. The store keeps which action days each arrival day holds
    (``action_days``). So a load recomputes only the report days that its rows
    belong to, now or before a reload, and reads only the arrival days that
    hold rows of those. The order and the size of the loads don't matter.
    """
    raw = actions_by_date(scan_actions(spark, tables_dir), start_date, end_date)
    loaded = [r[0] for r in raw.select("date").distinct().collect()]
    store = ResultStore(spark, store_root)
    typed = normalize_actions(raw).withColumn("date", F.col("date").cast("string"))
    for table, columns in ((ACTION_DAYS_TABLE, "action_day date, date string"), (REPORT_TABLE, ", ".join(DAILY_REPORT_COLUMNS))):
        store.ensure(table, columns, "date")

    def action_days() -> DataFrame:
        return store.read(ACTION_DAYS_TABLE, ["date", "action_day"])

    replaced = {r[0] for r in action_days().where(F.col("date").isin(loaded)).select("action_day").distinct().collect()}
    store.replace_many(TYPED_TABLE, typed, "date", loaded, keep=False)
    store.replace_many(QUARANTINE_TABLE, quarantine_reasons(raw), "date", loaded, keep=False)
    stored = store.read(TYPED_TABLE, typed.columns)
    held = stored.where(F.col("date").isin(loaded) & F.col("action_time").isNotNull()).select(
        F.to_date("action_time").alias("action_day"), "date").distinct()
    store.replace_many(ACTION_DAYS_TABLE, held, "date", loaded)

    touched = replaced | {r[0] for r in action_days().where(F.col("date").isin(loaded)).select("action_day").distinct().collect()}
    arrivals = [r[0] for r in action_days().where(F.col("action_day").isin(touched)).select("date").distinct().collect()]
    rows = stored.where(F.col("date").isin(arrivals) & F.to_date("action_time").isin(touched))
    report = daily_report(rows).withColumn("date", F.col("date").cast("string"))
    store.replace_many(REPORT_TABLE, report, "date", [day.isoformat() for day in touched])
    return store.read(REPORT_TABLE, report.columns).withColumn("date", F.to_date("date"))


def daily_report_job(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START, end_date: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """The whole daily traffic and sales report after loading the given arrival days; by default in a lasting store for each tables folder."""
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return update_daily_report(spark, tables_dir, store_root or f"{shared_dir(spark)}/daily-reports/{source}", start_date, end_date)
