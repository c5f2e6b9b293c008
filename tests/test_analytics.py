"""Queries without SQL checks, tested against brute-force versions built in
pandas/numpy from the same tables, or by held-out accuracy."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators import approx, graphs, users
from clickscope.operators.actions import normalize_actions
from clickscope.operators.logistic import fit_logistic
from clickscope.plans import report_jobs
from clickscope.sources.tables import scan_actions


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return normalize_actions(scan_actions(spark, sf001)).cache()


@pytest.fixture(scope="module")
def typed_pd(typed):
    return typed.select("user_id", "session_id", "page_id", "action_time", "search_keyword").toPandas()


def test_page_rank_matches_dense_solution(spark, sf001):
    ranks = {r.page_id: r.rank for r in report_jobs.page_rank(spark, sf001).collect()}
    pairs = [(a, b, c) for a, b, c in report_jobs.page_transitions(spark, sf001).collect() if a != b]
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    m = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1.0 / n)
    a = 0.85 * m.T + 0.15 / n
    vals, vecs = np.linalg.eig(a)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    assert set(ranks) == set(nodes)
    assert max(abs(v[idx[p]] - ranks[p]) for p in nodes) < 1e-8
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_page_rank_with_sink_page(spark):
    pairs = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (2, 1, 1), (3, 3, 5)],
                                  "from_page bigint, to_page bigint, pair_count bigint")
    ranks = {r.page_id: r.rank for r in graphs.page_rank(pairs, checkpoint=lambda df: df.checkpoint()).collect()}
    assert set(ranks) == {1, 2, 3} and all(v > 0 for v in ranks.values())
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_identity_components_union_find(spark, sf001, typed_pd):
    got = {r.user_id: (r.component_id, r.component_size)
           for r in report_jobs.identity_components(spark, sf001).collect()}
    rows = typed_pd.dropna(subset=["user_id"])
    parent = {u: u for u in rows.user_id.unique()}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for _, group in rows.groupby("session_id").user_id:
        members = list(group.unique())
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for u in parent:
        comp[find(u)].append(u)
    want = {u: (min(ms), len(ms)) for ms in comp.values() for u in ms}
    assert got == want


def test_identity_components_links_shared_sessions(spark):
    rows = [("2026-06-01", u, s, 1, "2026-06-01 1:00:00", None, None, None, None, None, None, None, 1)
            for u, s in [(5, "a"), (6, "a"), (6, "b"), (7, "b"), (9, "c")]]
    raw = spark.createDataFrame(rows, schemas.VISIT_ACTIONS)
    got = {r.user_id: (r.component_id, r.component_size)
           for r in users.identity_components(normalize_actions(raw)).collect()}
    assert got == {5: (5, 3), 6: (5, 3), 7: (5, 3), 9: (9, 1)}


def test_sessions_by_inactivity_brute_force(spark, sf001, typed_pd):
    got = sorted((r.user_id, r.session_start, r.session_end, r.step_count, r.upstream_sessions)
                 for r in report_jobs.sessions_by_inactivity(spark, sf001).collect())
    rows = typed_pd.dropna(subset=["user_id", "action_time"]).sort_values(["user_id", "action_time"])
    want = []
    for user, g in rows.groupby("user_id"):
        times = list(g.action_time)
        sids = list(g.session_id)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > 1800:
                want.append((int(user), times[start].to_pydatetime(), times[i - 1].to_pydatetime(),
                             i - start, len({s for s in sids[start:i] if s is not None})))
                start = i
    assert got == sorted(want)


def test_retention_cohorts_brute_force(spark, sf001, typed_pd):
    got = sorted(tuple(r) for r in report_jobs.user_retention_cohorts(spark, sf001)
                 .select("cohort_date", "day_offset", "active_users", "cohort_size").collect())
    rows = typed_pd.dropna(subset=["user_id", "action_time"]).copy()
    rows["day"] = rows.action_time.dt.date
    active = rows[["user_id", "day"]].drop_duplicates()
    cohort = active.groupby("user_id").day.min().rename("cohort")
    active = active.join(cohort, on="user_id")
    active["offset"] = [(d - c).days for d, c in zip(active.day, active.cohort)]
    sizes = cohort.value_counts()
    want = sorted((c, int(o), int(n), int(sizes[c])) for (c, o), n in active.groupby(["cohort", "offset"]).size().items())
    assert got == want


def test_approximate_distinct_users_within_bounds(spark, sf001):
    raw = scan_actions(spark, sf001)
    est = {r.date: r.approx_users for r in approx.approx_daily_unique_users(raw).collect()}
    exact = {r.date: r.n for r in raw.groupBy("date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(0.02 * n, 2)


def test_visit_length_quantiles_rank_bounds(spark, sf001):
    got = report_jobs.approx_visit_length_quantiles(spark, sf001).collect()
    from clickscope.plans.common import range_sessions
    lengths = range_sessions(spark, sf001, "1970-01-01", None).where("start_time is not null").select(
        F.to_date("start_time").alias("d"), "visit_length").toPandas()
    for row in got:
        values = np.sort(lengths[lengths.d == row.date].visit_length.to_numpy())
        n = len(values)
        assert n == row.sessions
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values < v).sum() <= (q + 0.01) * n


def test_heavy_hitters(spark, typed):
    got = {r.keyword: r.approx_searches for r in approx.heavy_hitter_keywords(typed).collect()}
    counts = typed.where("search_keyword is not null").groupBy("search_keyword").count().toPandas()
    n = counts["count"].sum()
    must = set(counts[counts["count"] > 0.01 * n].search_keyword)
    never = set(counts[counts["count"] < 0.009 * n].search_keyword)
    assert must <= set(got) and not (never & set(got))
    exact = dict(zip(counts.search_keyword, counts["count"]))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_pay_propensity_held_out_auc_and_repeatable(spark, sf001):
    first = report_jobs.session_pay_propensity(spark, sf001).toPandas().sort_values("session_id")
    second = report_jobs.session_pay_propensity(spark, sf001).toPandas().sort_values("session_id")
    assert first.session_id.is_unique and first.score.between(0, 1).all()
    assert _auc(first.paid, first.score) >= 0.70
    assert (first.score.to_numpy() == second.score.to_numpy()).all()


def test_fit_finds_the_best_weights_in_any_row_order(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 2)) * [1, 4] + [2, 10]
    y = (draw.random(3000) < 1 / (1 + np.exp(-(x @ [1.5, -0.4] + 0.5)))).astype(int)
    rows = [(float(a), float(b), int(label)) for (a, b), label in zip(x, y)]
    table = spark.createDataFrame(rows, "a double, b double, y int")
    weights = fit_logistic(table, ["a", "b"], "y", penalty=0.0)
    p = 1 / (1 + np.exp(-(x @ weights[1:] + weights[0])))
    assert np.abs(np.column_stack([np.ones(3000), x]).T @ (p - y) / 3000).max() < 1e-5
    mixed = spark.createDataFrame(rows[::-1], table.schema).repartition(7, "b")
    assert (fit_logistic(mixed, ["a", "b"], "y", penalty=0.0) == weights).all()
    assert not fit_logistic(table.limit(0), ["a", "b"], "y").any()
    one_label = fit_logistic(table.where("y = 0"), ["a", "b"], "y")
    assert np.isfinite(one_label).all() and one_label[0] < -2


def test_session_clusters_cover_every_session(spark, sf001, typed):
    clusters = report_jobs.session_clusters(spark, sf001, k=6)
    assert clusters.count() == typed.select("session_id").distinct().count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(6))
