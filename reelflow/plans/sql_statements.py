"""Building blocks of the DuckDB statements that state what the jobs return.

The statements read the stored tables as views of the same names and are
written independently of the Spark code: sessions with ``lag`` and a running
sum, rates in integer arithmetic, instants as TIMESTAMPTZ in UTC.
"""

# Epoch text: digits, optionally a point and more digits; ISO 8601 with date, time, optional offset.
EPOCH_RE = r"[0-9]+(\.[0-9]+)?"
ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def event_time_sql(col: str) -> str:
    """DuckDB expression: mixed epoch / ISO text to TIMESTAMPTZ, NULL when unusable."""
    t = f"trim({col})"
    num = f"TRY_CAST({t} AS DECIMAL(38,6))"
    raw = (
        f"CASE WHEN regexp_full_match({t}, '{EPOCH_RE}') THEN "
        f"CASE WHEN {num} < 253402300800 THEN timezone('UTC', make_timestamp(CAST({num} * 1000000 AS BIGINT))) END "
        f"WHEN regexp_full_match({t}, '{ISO_RE}') THEN TRY_CAST({t} AS TIMESTAMPTZ) END"
    )
    return f"(CASE WHEN year(timezone('UTC', {raw})) BETWEEN 1 AND 9999 THEN {raw} END)"


def utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


POSITION_SQL = "round(TRY_CAST(position_sec AS DECIMAL(38,6)), 1)"
VALUE_SQL = "round(TRY_CAST(value AS DECIMAL(38,6)), 2)"

CANONICAL_EVENTS_SQL = f"""
SELECT src_file, src_row, event_id, user_id, movie_id,
       nullif(movie_title, '') AS movie_title,
       nullif(genre, '') AS genre,
       nullif(session_id, '') AS session_id,
       nullif(lower(trim(event_type)), '') AS event_type,
       {event_time_sql('event_timestamp')} AS event_time,
       {utc_date_sql(event_time_sql('event_timestamp'))} AS event_date,
       CAST(CASE WHEN abs({POSITION_SQL}) < 1000000000 THEN {POSITION_SQL} END AS DECIMAL(10,1)) AS position_sec,
       coalesce(segment_index,
                CAST(floor(CAST(CASE WHEN abs({POSITION_SQL}) < 1000000000 THEN {POSITION_SQL} END AS DECIMAL(10,1)) / 300) AS INTEGER)) AS segment_index,
       duration_sec, session_seq, total_sessions,
       nullif(lower(trim(device)), '') AS device,
       nullif(tag_value, '') AS tag_value,
       CAST(CASE WHEN abs({VALUE_SQL}) < 100 THEN {VALUE_SQL} END AS DECIMAL(4,2)) AS value
FROM viewing_events
"""

def gap_sessions_sql(events_sql: str) -> str:
    """Gap sessions per (user, movie) of any event set with event_time, event_type, position_sec."""
    return f"""
WITH ev AS (
  SELECT * FROM ({events_sql}) WHERE event_time IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM ev WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, movie_id ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM flagged
)
SELECT user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count, coalesce(bool_or(event_type = 'complete'), false) AS completed
FROM numbered GROUP BY user_id, movie_id, sn
"""


# Gap sessions per (user, movie): a gap over 1800 s opens a session.
SESSIONS_SQL = f"""
WITH ev AS (
  SELECT * FROM ({CANONICAL_EVENTS_SQL}) WHERE event_time IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM ev WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, movie_id ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM flagged
)
SELECT user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count,
       coalesce(bool_or(event_type = 'complete'), false) AS completed,
       max(position_sec) AS max_position,
       max(duration_sec) AS max_duration_sec
FROM numbered GROUP BY user_id, movie_id, sn
"""

LOADED_MOVIES_SQL = """
SELECT movie_id, title, genres,
       CASE WHEN genres = '(no genres listed)' THEN CAST([] AS VARCHAR[])
            ELSE string_split(genres, '|') END AS genre_list
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn FROM movies)
WHERE rn = 1
"""

RUNTIMES_SQL = """
SELECT l.movie_id, m.runtime_min
FROM (SELECT movie_id, nullif(tmdb_id, '') AS tmdb_id,
             row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn
      FROM movie_links) l
LEFT JOIN movie_meta m ON m.tmdb_id = l.tmdb_id
WHERE l.rn = 1
"""


def rate_sql(pos: str, runtime: str, scale: int) -> str:
    """Integer-arithmetic completion rate: floor((2*10^s*pos10 + rt10) / (2*rt10)), clamped."""
    unit = 10**scale
    pos10 = f"CAST(({pos}) * 10 AS HUGEINT)"
    rt10 = f"CAST(({runtime}) AS HUGEINT) * 10"
    q = f"(({2 * unit} * {pos10} + {rt10}) // (2 * {rt10}))"
    clamped = f"least(greatest({q}, 0), {unit})"
    return (
        f"CASE WHEN ({pos}) IS NOT NULL AND ({runtime}) > 0 THEN "
        f"CAST(CAST({clamped} AS DECIMAL(18,0)) / {unit} AS DECIMAL({scale + 1},{scale})) END"
    )


SESSION_ID_SQL = (
    "CAST(('0x' || substr(md5(coalesce(CAST(s.user_id AS VARCHAR), '') || ':' "
    "|| coalesce(CAST(s.movie_id AS VARCHAR), '') || ':' "
    "|| CAST(epoch_us(s.start_ts) AS VARCHAR)), 1, 15)) AS BIGINT)"
)

ENRICHED_SQL = f"""
SELECT {SESSION_ID_SQL} AS session_id, s.user_id, s.movie_id, s.start_ts, s.end_ts,
       s.event_count, s.completed,
       {rate_sql('s.max_position', 'coalesce(r.runtime_min * 60, s.max_duration_sec)', 3)} AS completion_rate,
       mv.genre_list
FROM ({SESSIONS_SQL}) s
LEFT JOIN ({LOADED_MOVIES_SQL}) mv ON mv.movie_id = s.movie_id
LEFT JOIN ({RUNTIMES_SQL}) r ON r.movie_id = s.movie_id
WHERE s.user_id IS NOT NULL
"""

LABELLED_SQL = f"""
SELECT user_id, movie_id, session_id,
       coalesce(min(CASE WHEN event_type = 'session_start' THEN event_time END), min(event_time)) AS start_ts,
       coalesce(max(CASE WHEN event_type = 'session_end' THEN event_time END), max(event_time)) AS end_ts,
       count(*) AS event_count,
       coalesce(bool_or(event_type = 'complete'), false) AS completed,
       max(position_sec) AS max_position,
       max(duration_sec) AS max_duration_sec
FROM ({CANONICAL_EVENTS_SQL})
WHERE event_time IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id, movie_id, session_id
"""


def genre_buckets_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN ['(unknown)'] WHEN len({col}) = 0 THEN ['(no genres listed)'] "
        f"ELSE list_distinct({col}) END"
    )


def mean_rate_sql(col: str, scale: int) -> str:
    """Mean of non-NULL decimal rates, rounded half up, in integer arithmetic."""
    unit = 10**scale
    s = f"sum(CAST({col} * {unit} AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST((2 * {s} + {n}) // (2 * {n}) AS DECIMAL(18,0)) / {unit} "
        f"AS DECIMAL({scale + 1},{scale})) END"
    )
