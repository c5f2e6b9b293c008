"""Queries compared with DuckDB SQL that states their result, on the sf0.01 and odd tables."""

import pytest

from clickscope.operators.actions import NORMALIZED_ACTIONS_SQL
from clickscope.operators.ads import (
    AD_BLACKLIST_SQL,
    AD_CLEAN_CLICKS_SQL,
    AD_CLICK_TREND_SQL,
    AD_CLICKS_SQL,
    AD_PROVINCE_TOP_SQL,
    AD_STATS_SQL,
    AD_USER_CLICKS_SQL,
)
from clickscope.operators.categories import CATEGORY_CONVERSION_SQL, CATEGORY_COUNTS_SQL, TOP_CATEGORIES_SQL
from clickscope.operators.pages import (
    FUNNEL_PATHS_SQL,
    LANDING_PAGES_SQL,
    PAGE_DWELL_TIMES_SQL,
    PAGE_TRANSITIONS_SQL,
)
from clickscope.operators.products import AREA_PRODUCT_CLICKS_SQL, AREA_TOP_PRODUCTS_SQL
from clickscope.operators.sessions import SESSION_ROLLUP_SQL, SESSIONS_WITH_USERS_SQL
from clickscope.operators.quality import ACTION_QUALITY_REPORT_SQL
from clickscope.operators.sampling import SAMPLE_QUOTAS_SQL, SAMPLE_SESSIONS_SQL, SESSION_DETAIL_SQL
from clickscope.operators.stats import (
    SESSION_COUNT_SQL,
    SESSION_STATS_SQL,
    SESSIONS_PER_DAY_SQL,
    SESSIONS_PER_HOUR_SQL,
    STEP_LENGTH_HISTOGRAM_SQL,
    VISIT_LENGTH_HISTOGRAM_SQL,
)
from clickscope.operators.keywords import KEYWORD_POPULARITY_SQL
from clickscope.operators.users import (
    SESSIONS_BY_INACTIVITY_SQL,
    USER_ACTIVITY_SUMMARY_SQL,
    USER_RETENTION_COHORTS_SQL,
)
from clickscope.plans import report_jobs, session_jobs
from clickscope.streaming import ad_jobs
from clickscope.plans.common import WHOLE_LOG_START

from .helpers import duckdb_rows, normalize, spark_rows

WHOLE = NORMALIZED_ACTIONS_SQL.format(start=WHOLE_LOG_START, end="9999-12-31")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def compare(tables_dir, df, sql):
    got, want = normalize(spark_rows(df)), normalize(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want


def test_normalize_actions(spark, tables):
    compare(tables, session_jobs.normalize_actions(spark, tables), WHOLE)


def test_session_rollup(spark, tables):
    compare(tables, session_jobs.session_rollup(spark, tables), SESSION_ROLLUP_SQL.format(typed=WHOLE))


def test_sessions_with_users(spark, tables):
    sql = SESSIONS_WITH_USERS_SQL.format(rollup=SESSION_ROLLUP_SQL.format(typed=WHOLE))
    compare(tables, session_jobs.sessions_with_users(spark, tables), sql)


@pytest.mark.parametrize("task_id,start,end", [(2, "2026-06-03", "2026-06-04"), (26, "2026-06-14", "2026-06-16")])
def test_session_stats_of_unfiltered_tasks(spark, tables, task_id, start, end):
    typed = NORMALIZED_ACTIONS_SQL.format(start=start, end=end)
    sessions = SESSIONS_WITH_USERS_SQL.format(rollup=SESSION_ROLLUP_SQL.format(typed=typed))
    compare(tables, session_jobs.session_stats(spark, tables, task_id),
            SESSION_STATS_SQL.format(sessions=sessions, task_id=task_id))


def test_category_counts_of_whole_log(spark, tables):
    counts = report_jobs.category_conversion(spark, tables).select(
        "category_id", "click_count", "order_count", "pay_count")
    compare(tables, counts, CATEGORY_COUNTS_SQL.format(actions=WHOLE))


def test_page_transitions(spark, tables):
    compare(tables, report_jobs.page_transitions(spark, tables), PAGE_TRANSITIONS_SQL.format(actions=WHOLE))


def test_page_transitions_small_buckets(spark, tables):
    from clickscope.operators import pages
    from clickscope.operators.actions import normalize_actions
    from clickscope.sources.tables import scan_actions

    rows = pages.flow_rows(normalize_actions(scan_actions(spark, tables)))
    one_second = pages.transitions(rows, bucket_seconds=1).groupBy("from_page", "to_page").count()
    compare(tables, one_second, PAGE_TRANSITIONS_SQL.format(actions=WHOLE))


def test_landing_pages(spark, tables):
    compare(tables, report_jobs.landing_pages(spark, tables), LANDING_PAGES_SQL.format(actions=WHOLE))


def test_area_product_clicks(spark, tables):
    compare(tables, report_jobs.area_product_clicks(spark, tables), AREA_PRODUCT_CLICKS_SQL.format(actions=WHOLE))


def test_user_activity_summary(spark, tables):
    compare(tables, report_jobs.user_activity_summary(spark, tables),
            USER_ACTIVITY_SUMMARY_SQL.format(actions=WHOLE))


def test_keyword_popularity(spark, tables):
    compare(tables, report_jobs.keyword_popularity(spark, tables), KEYWORD_POPULARITY_SQL.format(actions=WHOLE, k=20))


def test_sessions_by_inactivity(spark, tables):
    compare(tables, report_jobs.sessions_by_inactivity(spark, tables),
            SESSIONS_BY_INACTIVITY_SQL.format(actions=WHOLE, gap=1800))


def test_user_retention_cohorts(spark, tables):
    compare(tables, report_jobs.user_retention_cohorts(spark, tables), USER_RETENTION_COHORTS_SQL.format(actions=WHOLE))


def test_category_conversion(spark, tables):
    compare(tables, report_jobs.category_conversion(spark, tables),
            CATEGORY_CONVERSION_SQL.format(counts=CATEGORY_COUNTS_SQL.format(actions=WHOLE)))


def test_page_dwell_times(spark, tables):
    compare(tables, report_jobs.page_dwell_times(spark, tables), PAGE_DWELL_TIMES_SQL.format(actions=WHOLE))


def test_ad_clicks(spark, tables):
    compare(tables, ad_jobs.batch_clicks(spark, tables), AD_CLICKS_SQL)


def test_ad_user_clicks(spark, tables):
    compare(tables, ad_jobs.ad_user_clicks(spark, tables), AD_USER_CLICKS_SQL.format(clicks=AD_CLICKS_SQL))


@pytest.mark.parametrize("threshold", [1, 3, 5])
def test_ad_stats_and_trend(spark, tables, threshold):
    clean = AD_CLEAN_CLICKS_SQL.format(clicks=AD_CLICKS_SQL, threshold=threshold)
    compare(tables, ad_jobs.ad_clicks_clean(spark, tables, threshold), clean)
    compare(tables, ad_jobs.ad_stats(spark, tables, threshold), AD_STATS_SQL.format(clean=clean))
    compare(tables, ad_jobs.ad_click_trend(spark, tables, threshold), AD_CLICK_TREND_SQL.format(clean=clean))


@pytest.mark.parametrize("threshold", [1, 5])
def test_ad_blacklist_and_province_top(spark, tables, threshold):
    user_clicks = AD_USER_CLICKS_SQL.format(clicks=AD_CLICKS_SQL)
    listed = AD_BLACKLIST_SQL.format(user_clicks=user_clicks, threshold=threshold)
    compare(tables, ad_jobs.ad_blacklist(spark, tables, threshold), listed)
    stats = AD_STATS_SQL.format(clean=AD_CLEAN_CLICKS_SQL.format(clicks=AD_CLICKS_SQL, threshold=threshold))
    compare(tables, ad_jobs.ad_province_top(spark, tables, threshold), AD_PROVINCE_TOP_SQL.format(stats=stats))


def test_area_top_products(spark, tables):
    sql = AREA_TOP_PRODUCTS_SQL.format(area_clicks=AREA_PRODUCT_CLICKS_SQL.format(actions=WHOLE))
    compare(tables, report_jobs.area_top_products(spark, tables), sql)


def test_funnel_paths_top(spark, tables):
    compare(tables, report_jobs.funnel_paths_top(spark, tables), FUNNEL_PATHS_SQL.format(actions=WHOLE, steps=5, top=50))


@pytest.mark.parametrize("task_id,start,end", [(2, "2026-06-03", "2026-06-04"), (26, "2026-06-14", "2026-06-16")])
def test_task_reports_of_unfiltered_tasks(spark, tables, task_id, start, end):
    typed = NORMALIZED_ACTIONS_SQL.format(start=start, end=end)
    sessions = SESSIONS_WITH_USERS_SQL.format(rollup=SESSION_ROLLUP_SQL.format(typed=typed))
    per_hour = SESSIONS_PER_HOUR_SQL.format(task_id=task_id, sessions=sessions)
    compare(tables, session_jobs.sessions_per_hour(spark, tables, task_id), per_hour)
    compare(tables, session_jobs.sessions_per_day(spark, tables, task_id), SESSIONS_PER_DAY_SQL.format(per_hour=per_hour))
    actions = f"SELECT * FROM ({typed}) WHERE session_id IN (SELECT session_id FROM ({sessions}))"
    counts = CATEGORY_COUNTS_SQL.format(actions=actions)
    compare(tables, report_jobs.category_counts(spark, tables, task_id), f"SELECT {task_id} AS task_id, * FROM ({counts})")
    compare(tables, report_jobs.top_categories(spark, tables, task_id), TOP_CATEGORIES_SQL.format(task_id=task_id, counts=counts))


@pytest.mark.parametrize("task_id,start,end", [(2, "2026-06-03", "2026-06-04"), (26, "2026-06-14", "2026-06-16")])
def test_counts_and_quotas_of_unfiltered_tasks(spark, tables, task_id, start, end):
    typed = NORMALIZED_ACTIONS_SQL.format(start=start, end=end)
    sessions = SESSIONS_WITH_USERS_SQL.format(rollup=SESSION_ROLLUP_SQL.format(typed=typed))
    compare(tables, session_jobs.visit_length_histogram(spark, tables, task_id),
            VISIT_LENGTH_HISTOGRAM_SQL.format(task_id=task_id, sessions=sessions))
    compare(tables, session_jobs.step_length_histogram(spark, tables, task_id),
            STEP_LENGTH_HISTOGRAM_SQL.format(task_id=task_id, sessions=sessions))
    compare(tables, session_jobs.session_count(spark, tables, task_id),
            SESSION_COUNT_SQL.format(task_id=task_id, before=sessions, after=sessions))
    per_hour = SESSIONS_PER_HOUR_SQL.format(task_id=task_id, sessions=sessions)
    compare(tables, session_jobs.sample_quotas(spark, tables, task_id), SAMPLE_QUOTAS_SQL.format(per_hour=per_hour, size=100))


def test_action_quality_report(spark, tables):
    compare(tables, report_jobs.action_quality_report(spark, tables), ACTION_QUALITY_REPORT_SQL)


@pytest.mark.parametrize("task_id,start,end", [(2, "2026-06-03", "2026-06-04"), (26, "2026-06-14", "2026-06-16")])
def test_sample_and_detail_of_unfiltered_tasks(spark, tables, task_id, start, end):
    typed = NORMALIZED_ACTIONS_SQL.format(start=start, end=end)
    sessions = SESSIONS_WITH_USERS_SQL.format(rollup=SESSION_ROLLUP_SQL.format(typed=typed))
    quotas = SAMPLE_QUOTAS_SQL.format(per_hour=SESSIONS_PER_HOUR_SQL.format(task_id=task_id, sessions=sessions), size=100)
    sample = SAMPLE_SESSIONS_SQL.format(task_id=task_id, seed=42, sessions=sessions, quotas=quotas)
    compare(tables, session_jobs.sample_sessions(spark, tables, task_id), sample)
    actions = f"SELECT * FROM ({typed}) WHERE session_id IN (SELECT session_id FROM ({sample}))"
    compare(tables, session_jobs.sampled_session_actions(spark, tables, task_id), actions)
    compare(tables, session_jobs.session_detail(spark, tables, task_id),
            SESSION_DETAIL_SQL.format(task_id=task_id, actions=actions))
