"""Category, page, product, user and data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import approx, baskets, categories, graphs, keywords, models, pages, products, quality, searches, users
from clickscope.operators.actions import normalize_actions
from clickscope.operators.sampling import session_actions
from clickscope.plans.common import (
    DEFAULT_PAGE_TASK,
    DEFAULT_SESSION_TASK,
    WHOLE_LOG_START,
    range_sessions,
    task,
    task_filtered_sessions,
    typed_actions,
)
from clickscope.runtime import shared_dir
from clickscope.sources import tables


def _task_actions(spark, tables_dir, task_id):
    params = task(spark, tables_dir, task_id)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    return session_actions(actions, task_filtered_sessions(spark, tables_dir, params))


def _tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), *df.columns)


# --- categories ---------------------------------------------------------------

def category_counts(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK) -> DataFrame:
    return _tag(categories.category_counts(_task_actions(spark, tables_dir, task_id)), task_id)


def top_categories(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK,
                   k: int = 10) -> DataFrame:
    counts = categories.category_counts(_task_actions(spark, tables_dir, task_id))
    return _tag(categories.top_categories(counts, k), task_id)


def top_category_active_sessions(spark: SparkSession, tables_dir: str,
                                 task_id: int = DEFAULT_SESSION_TASK, k: int = 10) -> DataFrame:
    actions = _task_actions(spark, tables_dir, task_id)
    top = categories.top_categories(categories.category_counts(actions), 10)
    ranked = categories.top_category_sessions(actions, top, k)
    return _tag(ranked.select("category_id", "session_id", "click_count", "rank"), task_id)


def segment_top_categories(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                           end_date: str | None = None, k: int = 10) -> DataFrame:
    """What each age band and sex clicks, orders and pays for most."""
    return categories.segment_top_categories(typed_actions(spark, tables_dir, start_date, end_date),
                                             range_sessions(spark, tables_dir, start_date, end_date), k)


def category_conversion(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                        end_date: str | None = None) -> DataFrame:
    counts = categories.category_counts(typed_actions(spark, tables_dir, start_date, end_date))
    return categories.category_conversion(counts)


# --- pages -----------------------------------------------------------------------

def page_transitions(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                     end_date: str | None = None) -> DataFrame:
    return pages.page_transitions(typed_actions(spark, tables_dir, start_date, end_date))


def page_conversion(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_PAGE_TASK) -> DataFrame:
    params = task(spark, tables_dir, task_id)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    return pages.page_conversion(actions, list(params.target_page_flow or ()), task_id)


def page_conversion_by_day(spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_PAGE_TASK) -> DataFrame:
    """A task's page flow followed over time: its one-step conversion rates per arrival day."""
    params = task(spark, tables_dir, task_id)
    actions = typed_actions(spark, tables_dir, params.start_text, params.end_text)
    return pages.page_conversion_by_day(actions, list(params.target_page_flow or ()), task_id)


def page_rank(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
              end_date: str | None = None) -> DataFrame:
    shared_dir(spark)
    pairs = pages.page_transitions(typed_actions(spark, tables_dir, start_date, end_date))
    return graphs.page_rank(pairs, checkpoint=lambda df: df.checkpoint())


def page_dwell_times(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                     end_date: str | None = None) -> DataFrame:
    return pages.page_dwell_times(typed_actions(spark, tables_dir, start_date, end_date))


def landing_pages(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                  end_date: str | None = None) -> DataFrame:
    return pages.landing_pages(typed_actions(spark, tables_dir, start_date, end_date))


def funnel_paths_top(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                     end_date: str | None = None) -> DataFrame:
    return pages.funnel_paths(typed_actions(spark, tables_dir, start_date, end_date))


# --- products -----------------------------------------------------------------------

def area_product_clicks(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                        end_date: str | None = None) -> DataFrame:
    return products.area_product_clicks(
        typed_actions(spark, tables_dir, start_date, end_date), tables.scan_cities(spark, tables_dir))


def area_top_products(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                      end_date: str | None = None, k: int = 3) -> DataFrame:
    clicks = area_product_clicks(spark, tables_dir, start_date, end_date)
    return products.area_top_products(clicks, tables.scan_products(spark, tables_dir), k)


def area_top_products_by_day(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                             end_date: str | None = None, k: int = 3) -> DataFrame:
    """How regional best-sellers change: each arrival day's most-clicked products per area."""
    clicks = products.area_product_clicks(
        typed_actions(spark, tables_dir, start_date, end_date), tables.scan_cities(spark, tables_dir), per=("date",))
    return products.area_top_products(clicks, tables.scan_products(spark, tables_dir), k, per=("date",), ranked=True)


def products_ordered_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Companions of each product in the baskets of all sessions, for bundles and shelf placement."""
    shared_dir(spark)
    return baskets.products_ordered_together(_all_typed(spark, tables_dir), k, checkpoint=lambda df: df.checkpoint())


# --- users and keywords ---------------------------------------------------------------

def _all_typed(spark, tables_dir):
    return normalize_actions(tables.scan_actions(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_activity_summary(_all_typed(spark, tables_dir))


def sessions_by_inactivity(spark: SparkSession, tables_dir: str, start_date: str = WHOLE_LOG_START,
                           end_date: str | None = None) -> DataFrame:
    shared_dir(spark)
    return users.sessions_by_inactivity(typed_actions(spark, tables_dir, start_date, end_date),
                                        checkpoint=lambda df: df.checkpoint())


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_retention_cohorts(_all_typed(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return users.identity_components(_all_typed(spark, tables_dir), checkpoint=lambda df: df.checkpoint())


def keyword_popularity(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return keywords.keyword_popularity(_all_typed(spark, tables_dir), k)


def search_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search terms lead to clicks, orders and payments, and which to nothing."""
    return searches.search_outcomes(_all_typed(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_keywords(_all_typed(spark, tables_dir))


def approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_unique_users(tables.scan_actions(spark, tables_dir))


def approx_visit_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_visit_length_quantiles(range_sessions(spark, tables_dir, WHOLE_LOG_START, None))


def action_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.action_quality_report(
        tables.scan_actions(spark, tables_dir), tables.scan_users(spark, tables_dir),
        tables.scan_cities(spark, tables_dir))


# --- learned models ---------------------------------------------------------------------

def session_pay_propensity(spark: SparkSession, tables_dir: str, train_until: str = "2026-06-21") -> DataFrame:
    return models.session_pay_propensity(_all_typed(spark, tables_dir), train_until)


def session_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return models.session_clusters(_all_typed(spark, tables_dir), k)


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return models.product_recommendations(_all_typed(spark, tables_dir), k)
