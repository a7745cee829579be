"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from reelflow.plans import analytics as A
from tests.compare import duck


def test_daily_viewers_within_five_percent(spark, sf_mid):
    got = {r["day"]: r["viewers_est"] for r in A.approx_daily_viewers(spark, sf_mid).collect()}
    exact = dict(duck(sf_mid).sql(
        f"SELECT event_date, count(DISTINCT user_id) FROM ({A.CANONICAL_EVENTS_SQL}) "
        "WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_completion_quantiles_within_rank_bounds(spark, sf_mid):
    rows = A.approx_completion_quantiles(spark, sf_mid).collect()
    con = duck(sf_mid)
    from reelflow.plans.sql_statements import ENRICHED_SQL, genre_buckets_sql

    values = {}
    for genre, rate in con.sql(
        f"SELECT unnest({genre_buckets_sql('genre_list')}), CAST(completion_rate AS DOUBLE) "
        f"FROM ({ENRICHED_SQL}) WHERE completion_rate IS NOT NULL").fetchall():
        values.setdefault(genre, []).append(rate)
    assert {r["genre"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["genre"]])
        n = len(vals)
        assert r["sessions"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= est <= hi


def test_top_movies_within_bounds(spark, sf_mid):
    got = A.approx_top_movies(spark, sf_mid).collect()
    exact = dict(duck(sf_mid).sql(
        f"SELECT movie_id, count(DISTINCT user_id) FROM ({A.CANONICAL_EVENTS_SQL}) "
        "WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1").fetchall())
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    assert len(got) == min(10, len(exact))
    for r in got:
        assert exact[r["movie_id"]] >= 0.98 * tenth
        assert abs(r["viewers_est"] - exact[r["movie_id"]]) <= 0.02 * exact[r["movie_id"]]


def test_weekly_viewers_from_daily_sketches(spark, sf_mid):
    got = {r["week_start"]: r["viewers_est"] for r in A.approx_weekly_viewers(spark, sf_mid).collect()}
    exact = dict(duck(sf_mid).sql(
        f"SELECT CAST(date_trunc('week', event_date) AS DATE), count(DISTINCT user_id) FROM ({A.CANONICAL_EVENTS_SQL}) "
        "WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert abs(got[week] - n) <= 0.05 * n
