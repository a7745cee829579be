"""Analytics jobs equal their DuckDB statements on the mid-size tables."""

from __future__ import annotations

import pytest

from reelflow.plans import analytics as A
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("normalize_event_times", A.normalize_event_times, A.NORMALIZE_EVENT_TIMES_SQL, None),
    ("canonical_events", A.canonical_events, A.CANONICAL_EVENTS_SQL, None),
    ("sessionize", A.sessionize, A.SESSIONIZE_SQL, None),
    ("enrich_sessions", A.enrich_sessions, A.ENRICH_SESSIONS_SQL,
     ["session_id", "user_id", "movie_id", "start_ts", "end_ts", "event_count", "completed",
      "completion_rate", "genre_list"]),
    ("labelled_sessions", A.labelled_sessions, A.LABELLED_SESSIONS_SQL, None),
    ("daily_genre_trend", A.daily_genre_trend, A.DAILY_GENRE_TREND_SQL, None),
    ("hourly_genre_trend", A.hourly_genre_trend, A.HOURLY_GENRE_TREND_SQL, None),
    ("daily_movie_ranking", A.daily_movie_ranking, A.DAILY_MOVIE_RANKING_SQL, None),
    ("daily_top_movies", A.daily_top_movies, A.DAILY_TOP_MOVIES_SQL, None),
    ("segment_heatmap", A.segment_heatmap, A.SEGMENT_HEATMAP_SQL, None),
    ("peak_segments", A.peak_segments, A.PEAK_SEGMENTS_SQL, None),
    ("engagement_summary", A.engagement_summary, A.ENGAGEMENT_SUMMARY_SQL, None),
    ("session_sequence", A.session_sequence, A.SESSION_SEQUENCE_SQL, None),
    ("user_sessions", A.user_sessions, A.USER_SESSIONS_SQL, None),
    ("session_accuracy", A.session_accuracy, A.SESSION_ACCURACY_SQL, None),
    ("daily_retention", A.daily_retention, A.DAILY_RETENTION_SQL, None),
    ("movie_rating_stats", A.movie_rating_stats, A.MOVIE_RATING_STATS_SQL, None),
    ("tag_counts", A.tag_counts, A.TAG_COUNTS_SQL, None),
    ("movie_catalogue", A.movie_catalogue, A.MOVIE_CATALOGUE_SQL, None),
    ("lookup_viewing_events", A.lookup_viewing_events, A.LOOKUP_VIEWING_EVENTS_SQL, None),
    ("dedupe_viewing_events", A.dedupe_viewing_events, A.DEDUPE_VIEWING_EVENTS_SQL, None),
    ("peak_concurrent_sessions", A.peak_concurrent_sessions, A.PEAK_CONCURRENT_SESSIONS_SQL, None),
    ("session_rollup_by_device", A.session_rollup_by_device, A.SESSION_ROLLUP_BY_DEVICE_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,cols", [c for c in CASES if c[2]], ids=[c[0] for c in CASES if c[2]])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql, cols):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir)
    cols = cols or got.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_duck(duck(data_dir), sql, cols), name)
