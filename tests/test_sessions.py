"""Hand-built session cases: roll-up, filters, statistics and sampling."""

import pytest
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.buckets import half_up_share
from clickscope.operators import categories, filters, pages, sampling, stats
from clickscope.operators.actions import actions_by_date, normalize_actions
from clickscope.operators.filters import SessionFilter
from clickscope.operators import sessions as session_parts
from clickscope.operators.sessions import session_rollup, sessions_with_users
from clickscope.plans import session_jobs

USERS = [(1, "u1", "n1", 20, "teacher", "Elpra", "male"),
         (2, "u2", "n2", 35, "nurse", "Xata", "female"),
         (3, "u3", "n3", 50, "nurse", "Elpra", "female")]

# (session, user, page, time, keyword, click category, order categories, pay categories)
ACTIONS = [
    ("s1", 1, 1, "2019-02-09 9:00:00", "hotpot", None, None, None),
    ("s1", 1, 2, "2019-02-09 9:00:01", "pot", None, None, None),
    ("s1", 1, 3, "2019-02-09 9:00:02", None, 12, None, None),
    ("s1", 1, 4, "2019-02-09 9:00:03", None, 1, None, None),
    ("s2", 2, 1, "2019-02-09 10:00:00", None, 12, None, None),
    ("s2", 2, 2, "2019-02-09 10:00:30", None, None, "12,3", None),
    ("s2", 2, 3, "2019-02-09 10:01:01", None, None, None, "12"),
    ("s3", 3, 1, "2019-02-09 10:15:00", "温泉", None, None, None),
    ("s4", 99, 1, "2019-02-09 11:00:00", None, 5, None, None),
    ("s5", 1, 1, "2019-02-10 0:00:00", "cake", None, None, None),
]

from .helpers import normalize, spark_rows


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(t[:10], u, s, p, t, kw, cat, None, oc, None, pc, None, 7)
            for s, u, p, t, kw, cat, oc, pc in ACTIONS]
    return spark.createDataFrame(rows, schemas.VISIT_ACTIONS)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, schemas.SHOP_USERS)


@pytest.fixture(scope="module")
def sessions(raw, users):
    typed = normalize_actions(actions_by_date(raw, "2019-02-09", "2019-02-09"))
    return sessions_with_users(session_rollup(typed), users).cache()


def test_rollup(sessions):
    got = {r.session_id: r for r in sessions.collect()}
    assert set(got) == {"s1", "s2", "s3"}
    assert (got["s1"].visit_length, got["s1"].step_length) == (3, 4)
    assert (got["s2"].visit_length, got["s2"].step_length) == (61, 3)
    assert (got["s3"].visit_length, got["s3"].step_length) == (0, 1)
    assert got["s1"].search_keywords == ["hotpot", "pot"]
    assert got["s1"].click_category_ids == [1, 12]
    assert got["s3"].click_category_ids == []


def test_rollup_parts_match_rollup(raw):
    typed = normalize_actions(raw)
    whole = {r.session_id: r for r in session_rollup(typed).collect()}
    parts = {
        "search_keywords": session_parts.session_keywords(typed),
        "click_category_ids": session_parts.session_categories(typed),
        "visit_length": session_parts.session_duration(typed),
        "step_length": session_parts.session_steps(typed),
    }
    for column, df in parts.items():
        got = {r.session_id: r for r in df.collect()}
        assert set(got) == set(whole)
        for sid, row in got.items():
            for name in row.asDict():
                assert row[name] == whole[sid][name], (column, sid, name)


def test_statistics_row(sessions):
    row = stats.session_stats(sessions, 7).collect()[0]
    assert row.session_count == 3
    assert row.visit_length_1s_3s_ratio == 0.33 and row.visit_length_1m_3m_ratio == 0.33
    assert row.step_length_1_3_ratio == 0.67 and row.step_length_4_6_ratio == 0.33
    assert row.visit_length_30m_ratio == 0.0


def test_filters(sessions):
    def ids(df):
        return sorted(r.session_id for r in df.collect())

    assert ids(filters.filter_sex(sessions, "female")) == ["s2", "s3"]
    assert ids(filters.filter_keywords(sessions, ["pot"])) == ["s1"]
    assert ids(filters.filter_age(sessions, 30, None)) == ["s1", "s2", "s3"]
    assert ids(filters.filter_age(sessions, 30, 50)) == ["s2", "s3"]
    assert ids(filters.filter_city(sessions, ["Elpra"])) == ["s1", "s3"]
    assert ids(filters.filter_city(sessions, ["Elpra "])) == []
    assert ids(filters.filter_categories(sessions, [12])) == ["s1", "s2"]
    combined = SessionFilter(professionals=("nurse",), sex="female", category_ids=(12,))
    assert ids(filters.filter_sessions(sessions, combined)) == ["s2"]


def test_session_count(sessions):
    row = stats.session_count(sessions, SessionFilter(sex="female"), 1).collect()[0]
    assert (row.sessions_before, row.sessions_after) == (3, 2)


def test_sample_takes_all_small_strata(raw, sessions):
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(sessions), 100)
    sample = sampling.sample_sessions(sessions, quotas, 100, 42)
    assert sorted(r.session_id for r in sample.collect()) == ["s1", "s2", "s3"]
    typed = normalize_actions(actions_by_date(raw, "2019-02-09", "2019-02-09"))
    assert sampling.session_actions(typed, sample, at_most=8).count() == 8


def test_top_categories(raw, sessions):
    typed = normalize_actions(actions_by_date(raw, "2019-02-09", "2019-02-09"))
    actions = sampling.session_actions(typed, sessions)
    top = categories.top_categories(categories.category_counts(actions)).collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count, r.rank) for r in top] == [
        (12, 2, 1, 1, 1), (1, 1, 0, 0, 2), (3, 0, 1, 0, 3)]


def test_page_conversion_counts_unknown_users(raw):
    typed = normalize_actions(actions_by_date(raw, "2019-02-09", "2019-02-09"))
    rows = pages.page_conversion(typed, [1, 2, 3], 1).orderBy("step").collect()
    assert [r.rate for r in rows] == [0.5, 1.0]


def test_bucket_edges(spark):
    durations = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    df = spark.createDataFrame(
        [(f"d{i}", d, 1) for i, d in enumerate(durations)] + [(f"s{i}", 0, s) for i, s in enumerate(steps)],
        "session_id string, visit_length bigint, step_length bigint")
    visit = {r.bucket: r.session_count for r in stats.visit_length_histogram(df, 1).collect()}
    assert visit == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2,
                     "3m_10m": 2, "10m_30m": 2, "30m": 1}
    step_only = df.where(F.col("session_id").startswith("s"))
    step = {r.bucket: r.session_count for r in stats.step_length_histogram(step_only, 1).collect()}
    assert step == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}


def test_half_up_share(spark):
    df = spark.createDataFrame([(3, 40), (29, 200), (1, 3), (2, 3), (0, 0), (5, 5)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_share(F.col("n"), F.col("d"))).collect()]
    assert got == [0.08, 0.15, 0.33, 0.67, None, 1.0]


def test_quota_flooring(spark):
    per_hour = spark.createDataFrame(
        [("2026-06-01", 3, 29), ("2026-06-01", 4, 71)], "date string, hour int, session_count bigint"
    ).withColumn("date", F.to_date("date"))
    got = {r.hour: r.quota for r in sampling.sample_quotas(per_hour, 100).collect()}
    assert got == {3: 28, 4: 71}


def test_long_range_gives_empty_sample(spark):
    rows = [(f"2026-01-01 00:00:00", d) for d in range(101)]
    per_hour = spark.createDataFrame(rows, "t string, d int").select(
        F.date_add(F.to_date(F.col("t").substr(1, 10)), F.col("d")).alias("date"),
        F.lit(0).alias("hour"), F.lit(5).cast("bigint").alias("session_count"))
    assert sampling.sample_quotas(per_hour, 100).where("quota > 0").count() == 0


def test_no_match_gives_null_shares(sessions):
    none = filters.filter_sex(sessions, "nobody")
    row = stats.session_stats(none, 1).collect()[0]
    assert row.session_count == 0 and row.visit_length_1s_3s_ratio is None


def test_bad_time_counts_as_step(spark, users):
    rows = [("2019-02-09", 1, "s9", 1, "2019-02-09 9:00:00", None, None, None, None, None, None, None, 7),
            ("2019-02-09", 1, "s9", 2, "junk", None, None, None, None, None, None, None, 7),
            ("2019-02-09", 1, "s9", 3, "2019-02-09 9:00:05", "a=b|c,d", None, None, None, None, None, None, 7)]
    raw = spark.createDataFrame(rows, schemas.VISIT_ACTIONS)
    row = session_rollup(normalize_actions(raw)).collect()[0]
    assert (row.step_length, row.visit_length) == (3, 5)
    text = sampling.session_sample_text(session_rollup(normalize_actions(raw))).collect()[0]
    assert text.search_keywords == "a=b|c,d" and text.click_category_ids is None


def test_large_samples_choose_the_same_sessions(spark, sf001):
    sessions = session_jobs.filter_sessions(spark, sf001, 2)
    per_hour = sampling.sessions_per_hour(sessions)
    for size in (0, 7, 300, 1000):
        quotas = sampling.sample_quotas(per_hour, size)
        ranked = normalize(spark_rows(sampling.sample_sessions(sessions, quotas, size)))
        assert normalize(spark_rows(sampling.sample_by_threshold(sessions, quotas))) == ranked
    everyone = sampling.sample_quotas(per_hour, 10**9)
    assert sampling.sample_sessions(sessions, everyone, 10**9).count() == sessions.where("start_time IS NOT NULL").count()
