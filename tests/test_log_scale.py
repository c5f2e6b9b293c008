"""How often and how widely jobs move the action log, read from their plans, and outcomes across hours."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickscope.operators.actions import normalize_actions
from clickscope.operators.quality import action_quality_report
from clickscope.operators.searches import search_outcomes
from clickscope.sources import tables
from clickscope.sources.results import ResultStore


@pytest.fixture()
def actions(spark, sf001):
    return normalize_actions(tables.scan_actions(spark, sf001))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_compared_only_after_the_shuffle(spark, sf001):
    plan = _plan(action_quality_report(*(scan(spark, sf001) for scan in (tables.scan_actions, tables.scan_users, tables.scan_cities))))
    assert not any("Aggregate" in line and "pay_product_ids" in line for line in plan[plan.index("REPARTITION_BY_COL"):].splitlines())


def test_a_search_owns_outcomes_of_later_hours_and_the_log_is_shuffled_by_few_steps(spark, actions):
    assert _plan(search_outcomes(actions)).count("Exchange hashpartitioning(session_id") <= 4
    rows = [("s", "10:00:00", "tea", None), ("s", "10:59:00", "cup", None), ("s", "12:10:00", None, 5), ("s", "14:00:00", "pot", None),
            ("s", "14:00:00", "Tea ", None), ("s", "15:00:00", None, 6), ("t", "09:00:00", None, 7), ("t", "11:00:00", "cup", None)]
    typed = spark.createDataFrame(rows, "session_id string, at string, search_keyword string, click_product_id long").select(
        "*", F.expr("to_timestamp_ntz('2026-06-01 ' || at)").alias("action_time"), F.lit(None).cast("long").alias("click_category_id"),
        *(F.lit(None).cast("array<long>").alias(f"{kind}_{what}_ids") for kind in ("order", "pay") for what in ("category", "product")))
    assert {r.term: (r.searches, r.clicked_searches) for r in search_outcomes(typed).collect()} == {"tea": (2, 1), "cup": (2, 1), "pot": (1, 1)}


def test_many_partitions_are_written_without_sorting_a_task(spark, scratch, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), write(self, *a, **k))[1])
    store = ResultStore(spark, scratch)
    rows = spark.range(300).select(F.col("id"), (F.col("id") % 100).cast("string").alias("day"))  # more days than open files
    store.replace_many("days", rows, "day", [str(d) for d in range(100)])
    assert max(seen) > 1 and spark.conf.get(name) == before
    assert {(r.id, r.day) for r in store.read("days", ["id", "day"]).collect()} == {(i, str(i % 100)) for i in range(300)}
