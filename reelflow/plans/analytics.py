"""Analytics jobs: events, sessions, trends, rankings, heatmaps and engagement.

Every job reads whole tables from ``data_dir`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB over the tables as
views, and are what the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import approx as ap
from reelflow.operators import engagement as eng
from reelflow.operators import events as ev
from reelflow.operators import sessions as ses
from reelflow.operators import trends as tr
from reelflow.operators.catalogue import movie_catalogue as join_catalogue
from reelflow.operators.recommend import recommend_movies as suggest
from reelflow.plans import inputs
from reelflow.plans.sql_statements import (
    CANONICAL_EVENTS_SQL, ENRICHED_SQL, LABELLED_SQL, LOADED_MOVIES_SQL, RUNTIMES_SQL,
    SESSIONS_SQL, event_time_sql, genre_buckets_sql, mean_rate_sql, rate_sql,
)
from reelflow.sources.tables import read_table

SESSION_OUTPUT = ["user_id", "movie_id", "start_ts", "end_ts", "event_count", "completed",
                  "max_position_sec"]


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed UTC event time, or the reason it is unusable, for every raw event row."""
    return ev.normalize_event_times(inputs.raw_events(spark, data_dir))


NORMALIZE_EVENT_TIMES_SQL = f"""
SELECT src_file, src_row, event_id, {event_time_sql('event_timestamp')} AS event_time,
       CASE WHEN {event_time_sql('event_timestamp')} IS NOT NULL THEN NULL
            WHEN event_timestamp IS NULL OR trim(event_timestamp) = '' THEN 'empty'
            ELSE 'invalid' END AS reason
FROM viewing_events
"""


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event row typed into the canonical event shape."""
    return inputs.events(spark, data_dir)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions per user and movie, closed by more than 30 idle minutes."""
    return inputs.sessions(spark, data_dir).select(*SESSION_OUTPUT)


SESSIONIZE_SQL = f"""
SELECT user_id, movie_id, start_ts, end_ts, event_count, completed,
       CAST(max_position AS DOUBLE) AS max_position_sec
FROM ({SESSIONS_SQL})
"""


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions as rows of the sessions table, stamped with the run's start time."""
    return inputs.enriched(spark, data_dir)


ENRICH_SESSIONS_SQL = f"SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM ({ENRICHED_SQL})"


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth sessions from the client's labels and start/end markers."""
    return inputs.labelled(spark, data_dir).select(
        "user_id", "movie_id", "session_id", "start_ts", "end_ts", "event_count", "completed"
    )


LABELLED_SESSIONS_SQL = f"""
SELECT user_id, movie_id, session_id, start_ts, end_ts, event_count, completed FROM ({LABELLED_SQL})
"""


def daily_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and mean completion per UTC day and genre."""
    return tr.daily_genre_trend(inputs.enriched(spark, data_dir))


def _trend_sql(bucket: str, name: str) -> str:
    return f"""
SELECT {name}, genre, count(*) AS session_count, {mean_rate_sql('completion_rate', 3)} AS completion_rate
FROM (SELECT {bucket} AS {name}, unnest({genre_buckets_sql('genre_list')}) AS genre, completion_rate
      FROM ({ENRICHED_SQL}))
GROUP BY {name}, genre
"""


DAILY_GENRE_TREND_SQL = _trend_sql("CAST(timezone('UTC', start_ts) AS DATE)", "trend_date")


def hourly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and mean completion per UTC hour of day and genre."""
    return tr.hourly_genre_trend(inputs.enriched(spark, data_dir))


HOURLY_GENRE_TREND_SQL = _trend_sql("CAST(hour(timezone('UTC', start_ts)) AS INTEGER)", "hour")


def daily_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked per UTC day by session count, ties sharing a rank."""
    return tr.daily_movie_ranking(inputs.sessions(spark, data_dir))


DAILY_MOVIE_RANKING_SQL = f"""
SELECT trend_date, movie_id, CAST(rank() OVER (PARTITION BY trend_date ORDER BY session_count DESC) AS INTEGER) AS rank,
       session_count
FROM (SELECT CAST(timezone('UTC', start_ts) AS DATE) AS trend_date, movie_id, count(*) AS session_count
      FROM ({SESSIONS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1, 2)
"""


def daily_top_movies(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """The top_k best-ranked movies of each day; ties at the cut included."""
    return tr.top_ranked(tr.daily_movie_ranking(inputs.sessions(spark, data_dir)), top_k)


DAILY_TOP_MOVIES_SQL = f"SELECT * FROM ({DAILY_MOVIE_RANKING_SQL}) WHERE rank <= 10"


def segment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per movie and 300-second segment, with labels and a peak flag."""
    counts = tr.segment_watch_counts(inputs.events(spark, data_dir))
    return tr.segment_heatmap(counts, inputs.movies(spark, data_dir))


WATCH_COUNTS_SQL = f"""
SELECT movie_id, segment_index, count(DISTINCT session_id) AS watch_count
FROM ({CANONICAL_EVENTS_SQL})
WHERE event_time IS NOT NULL AND session_id IS NOT NULL AND segment_index IS NOT NULL
GROUP BY movie_id, segment_index
"""

RANKED_SEGMENTS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY movie_id ORDER BY watch_count DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY movie_id) AS segments
FROM ({WATCH_COUNTS_SQL})
"""

SEGMENT_HEATMAP_SQL = f"""
SELECT c.movie_id, m.title AS movie_title, m.genre_list[1] AS genre, c.segment_index, c.watch_count,
       10 * (c.rank - 1) < c.segments AS is_peak_segment
FROM ({RANKED_SEGMENTS_SQL}) c LEFT JOIN ({LOADED_MOVIES_SQL}) m ON m.movie_id = c.movie_id
"""


def peak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's top tenth of segments by watch count, ties included."""
    return tr.peak_segments(tr.segment_watch_counts(inputs.events(spark, data_dir)))


PEAK_SEGMENTS_SQL = f"""
SELECT movie_id, segment_index, watch_count, rank, segments FROM ({RANKED_SEGMENTS_SQL})
WHERE 10 * (rank - 1) < segments
"""


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and movie: labelled sessions, completions, latest rating and flags."""
    return eng.engagement_summary(
        inputs.labelled(spark, data_dir),
        inputs.runtimes(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
        inputs.movies(spark, data_dir),
    )


ENGAGEMENT_SUMMARY_SQL = f"""
WITH s AS (
  SELECT l.*, {rate_sql('l.max_position', 'coalesce(r.runtime_min * 60, l.max_duration_sec)', 4)} AS completion
  FROM ({LABELLED_SQL}) l LEFT JOIN ({RUNTIMES_SQL}) r ON r.movie_id = l.movie_id
  WHERE l.user_id IS NOT NULL
), p AS (
  SELECT user_id, movie_id, CAST(count(*) AS INTEGER) AS total_sessions,
         {mean_rate_sql('completion', 4)} AS avg_completion,
         arg_max_null(completion, (start_ts, session_id)) AS last_completion,
         bool_or(completed) AS completed_fully,
         max(start_ts) AS last_start,
         min(CASE WHEN completed THEN end_ts END) AS first_done_end
  FROM s GROUP BY user_id, movie_id
), rt AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_epoch, rating)) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
)
SELECT p.user_id, p.movie_id, m.title AS movie_title, m.genre_list[1] AS genre, p.total_sessions,
       p.avg_completion, p.last_completion,
       TRY_CAST(round(CAST(rt.rating AS DECIMAL(20,6)), 1) AS DECIMAL(2,1)) AS user_rating,
       p.completed_fully, coalesce(p.last_start > p.first_done_end, false) AS is_rewatch
FROM p
LEFT JOIN rt ON rt.user_id = p.user_id AND rt.movie_id = p.movie_id
LEFT JOIN ({LOADED_MOVIES_SQL}) m ON m.movie_id = p.movie_id
"""


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's sessions numbered by start time, with the pair's total."""
    return ses.session_sequence(inputs.sessions(spark, data_dir))


SESSION_SEQUENCE_SQL = f"""
SELECT user_id, movie_id, start_ts,
       CAST(row_number() OVER (PARTITION BY user_id, movie_id ORDER BY start_ts) AS INTEGER) AS session_seq,
       CAST(count(*) OVER (PARTITION BY user_id, movie_id) AS INTEGER) AS total_sessions
FROM ({SESSIONS_SQL})
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions per user across movies, with the number of movies in each."""
    return ses.user_sessions(inputs.events(spark, data_dir)).select(
        "user_id", "start_ts", "end_ts", "event_count", "completed", "max_position_sec",
        "movie_count",
    )


USER_SESSIONS_SQL = f"""
WITH ev AS (SELECT * FROM ({CANONICAL_EVENTS_SQL}) WHERE event_time IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM f
)
SELECT user_id, min(event_time) AS start_ts, max(event_time) AS end_ts, count(*) AS event_count,
       coalesce(bool_or(event_type = 'complete'), false) AS completed,
       CAST(max(position_sec) AS DOUBLE) AS max_position_sec,
       count(DISTINCT movie_id) AS movie_count
FROM n GROUP BY user_id, sn
"""


def session_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions scored against labelled sessions."""
    return ses.session_accuracy(inputs.sessions(spark, data_dir), inputs.labelled(spark, data_dir))


SESSION_ACCURACY_SQL = f"""
WITH c AS (SELECT * FROM ({SESSIONS_SQL}) WHERE user_id IS NOT NULL),
l AS (SELECT * FROM ({LABELLED_SQL}) WHERE user_id IS NOT NULL),
pairs AS (
  SELECT l.user_id, l.movie_id, l.session_id, c.start_ts AS c_start
  FROM l JOIN c ON l.user_id = c.user_id AND l.movie_id IS NOT DISTINCT FROM c.movie_id
   AND l.start_ts <= c.end_ts AND c.start_ts <= l.end_ts
), k AS (
  SELECT (SELECT count(*) FROM c) AS computed,
         (SELECT count(*) FROM l) AS labelled,
         (SELECT count(*) FROM l WHERE EXISTS (SELECT 1 FROM c WHERE c.user_id = l.user_id
            AND c.movie_id IS NOT DISTINCT FROM l.movie_id AND c.start_ts = l.start_ts AND c.end_ts = l.end_ts)) AS exact,
         (SELECT count(*) FROM (SELECT 1 FROM pairs GROUP BY user_id, movie_id, session_id HAVING count(*) >= 2)) AS split,
         (SELECT count(*) FROM (SELECT 1 FROM pairs GROUP BY user_id, movie_id, c_start HAVING count(*) >= 2)) AS merged
)
SELECT computed, labelled, exact, split, merged,
       CASE WHEN computed > 0 THEN exact / computed END AS precision,
       CASE WHEN labelled > 0 THEN exact / labelled END AS recall
FROM k
"""


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-day cohort active again 1, 7 and 14 days later."""
    return eng.daily_retention(inputs.events(spark, data_dir))


DAILY_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, event_date AS day FROM ({CANONICAL_EVENTS_SQL})
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id),
sz AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY cohort_date),
g AS (SELECT sz.*, o.n AS day_offset FROM sz, (VALUES (1), (7), (14)) o(n)
      WHERE sz.cohort_date + o.n <= (SELECT max(day) FROM d)),
r AS (SELECT c.cohort_date, CAST(d.day - c.cohort_date AS INTEGER) AS day_offset, count(*) AS retained_users
      FROM d JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_date, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_users,
       coalesce(r.retained_users, 0) AS retained_users,
       coalesce(r.retained_users, 0) / g.cohort_users AS retention
FROM g LEFT JOIN r ON r.cohort_date = g.cohort_date AND r.day_offset = g.day_offset
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: raters and the mean of each rater's latest rating."""
    return eng.movie_rating_stats(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating
FROM (SELECT user_id, movie_id, arg_max(rating, (rated_epoch, rating)) AS rating
      FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id)
GROUP BY movie_id
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and uses per movie and normalised tag."""
    return eng.tag_counts(read_table(spark, data_dir, "tags"))


TAG_COUNTS_SQL = """
SELECT movie_id, tag, count(DISTINCT user_id) AS users, count(*) AS uses
FROM (SELECT movie_id, user_id,
             lower(trim(regexp_replace(nfc_normalize(tag), '\\s+', ' ', 'g'))) AS tag FROM tags)
WHERE tag <> ''
GROUP BY movie_id, tag
"""


def movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per loaded movie with external ids and fetched metadata."""
    return join_catalogue(
        inputs.movies(spark, data_dir),
        read_table(spark, data_dir, "movie_links"),
        read_table(spark, data_dir, "movie_meta"),
    )


MOVIE_CATALOGUE_SQL = f"""
SELECT m.movie_id, m.title, m.genre_list, l.imdb_id, l.tmdb_id, mm.runtime_min, mm.release_date,
       mm.poster_path, mm.overview, mm.popularity
FROM ({LOADED_MOVIES_SQL}) m
LEFT JOIN (SELECT movie_id, nullif(imdb_id, '') AS imdb_id, nullif(tmdb_id, '') AS tmdb_id,
                  row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn FROM movie_links) l
       ON l.movie_id = m.movie_id AND l.rn = 1
LEFT JOIN movie_meta mm ON mm.tmdb_id = l.tmdb_id
"""

LOOKUP_USER = 42
LOOKUP_START = "2024-04-01 00:00:00"
LOOKUP_END = "2024-05-01 00:00:00"


def lookup_viewing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 42's events in April 2024 (UTC), repeats included."""
    return ev.lookup_events(inputs.events(spark, data_dir), LOOKUP_USER, LOOKUP_START, LOOKUP_END)


LOOKUP_VIEWING_EVENTS_SQL = f"""
SELECT src_file, src_row, event_id, movie_id, session_id, event_type, event_time, position_sec
FROM ({CANONICAL_EVENTS_SQL})
WHERE user_id = 42 AND event_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2024-05-01 00:00:00+00'
"""


def dedupe_viewing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, the first copy in file order, with copy counts and a conflict flag."""
    return ev.dedupe_viewing_events(inputs.raw_events(spark, data_dir))


DEDUPE_VIEWING_EVENTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src_file, src_row) AS rn,
                  count(*) OVER (PARTITION BY event_id) AS copies FROM viewing_events),
v AS (SELECT event_id, count(*) AS variants FROM (
        SELECT DISTINCT event_id, user_id, movie_id, movie_title, genre, session_id, event_type,
               event_timestamp, position_sec, segment_index, duration_sec, session_seq,
               total_sessions, device, tag_value, value FROM viewing_events) GROUP BY event_id)
SELECT r.event_id, src_file, src_row, user_id, movie_id, session_id, event_type, event_timestamp,
       position_sec, copies, v.variants > 1 AS conflicting
FROM r JOIN v ON v.event_id = r.event_id WHERE rn = 1
"""


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per UTC day (HyperLogLog++)."""
    return ap.approx_daily_viewers(inputs.events(spark, data_dir))


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of session completion per genre."""
    return ap.approx_completion_quantiles(inputs.enriched(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten movies with the most distinct viewers."""
    return ap.approx_top_movies(inputs.events(spark, data_dir))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten unwatched movies per user from viewing and rating history."""
    return suggest(inputs.sessions(spark, data_dir), read_table(spark, data_dir, "ratings"),
                   inputs.movies(spark, data_dir))


def approx_weekly_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per ISO week, merged from daily viewer sketches."""
    return ap.weekly_viewers_from_sketches(ap.daily_viewer_sketches(inputs.events(spark, data_dir)))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at once on each UTC day, to size topic partitions and load tests."""
    return ses.peak_concurrent_sessions(inputs.sessions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
p AS (SELECT unnest(generate_series(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS day, start_ts FROM s),
t AS (SELECT DISTINCT CAST(day AS DATE) AS day, greatest(day, start_ts) AS moment FROM p),
n AS (SELECT t.day, moment, count(*) AS n FROM t JOIN s ON s.start_ts <= moment AND s.end_ts >= moment GROUP BY ALL)
SELECT day, n AS peak_sessions, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1
"""


def session_rollup_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, completion and mean length per UTC day and device, for client quality dashboards."""
    enriched = inputs.enriched(spark, data_dir)
    return tr.session_rollup_by_device(enriched, ses.session_devices(enriched, inputs.events(spark, data_dir)))


SESSION_ROLLUP_BY_DEVICE_SQL = f"""
WITH s AS ({ENRICHED_SQL}), e AS ({CANONICAL_EVENTS_SQL}),
d AS (SELECT DISTINCT s.session_id, e.device FROM s JOIN e
      ON e.user_id = s.user_id AND e.movie_id IS NOT DISTINCT FROM s.movie_id
     AND e.event_time BETWEEN s.start_ts AND s.end_ts WHERE e.device IS NOT NULL)
SELECT CAST(s.start_ts AS DATE) AS day, coalesce(d.device, '(unknown)') AS device, count(*) AS session_count,
       {mean_rate_sql('s.completion_rate', 3)} AS completion_rate,
       avg((epoch_us(s.end_ts) - epoch_us(s.start_ts)) / 1e6) AS mean_length_sec
FROM s LEFT JOIN d ON d.session_id = s.session_id GROUP BY 1, 2
"""


def movie_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where viewers give up on each movie."""
    return eng.movie_drop_off(inputs.events(spark, data_dir))


MOVIE_DROP_OFF_SQL = f"""
WITH v AS (SELECT movie_id, user_id, max(segment_index) AS segment_index, coalesce(bool_or(event_type = 'complete'), false) AS finished
           FROM ({CANONICAL_EVENTS_SQL})
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND segment_index IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT movie_id, segment_index FROM v)
SELECT s.movie_id, s.segment_index, count(*) AS reached, count(*) FILTER (v.segment_index = s.segment_index) AS stopped,
       count(*) FILTER (v.segment_index = s.segment_index AND NOT finished) AS gave_up,
       count(*) FILTER (v.segment_index = s.segment_index AND NOT finished) / count(*) AS drop_rate
FROM s JOIN v ON v.movie_id = s.movie_id AND v.segment_index >= s.segment_index GROUP BY 1, 2
"""
