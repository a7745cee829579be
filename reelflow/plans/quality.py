"""Data-quality jobs over the raw event table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import quality as q
from reelflow.operators.catalogue import orphan_movie_refs as find_orphans
from reelflow.plans import inputs
from reelflow.plans.sql_statements import CANONICAL_EVENTS_SQL, event_time_sql
from reelflow.schemas import EVENT_COLUMNS, LINEAGE_COLUMNS
from reelflow.sources.tables import read_table


def event_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows that break the event table's rules, with every reason."""
    return q.event_constraint_check(inputs.raw_events(spark, data_dir))


_POS = "round(TRY_CAST(position_sec AS DECIMAL(38,6)), 1)"
_VAL = "round(TRY_CAST(value AS DECIMAL(38,6)), 2)"
REASONS_SQL = f"""
SELECT src_file, src_row, event_id, list_sort(list_filter([
   CASE WHEN event_id IS NULL THEN 'null_event_id' END,
   CASE WHEN user_id IS NULL THEN 'null_user_id' END,
   CASE WHEN movie_id IS NULL THEN 'null_movie_id' END,
   CASE WHEN nullif(session_id, '') IS NULL THEN 'null_session_id' END,
   CASE WHEN nullif(trim(event_type), '') IS NULL THEN 'null_event_type' END,
   CASE WHEN {event_time_sql('event_timestamp')} IS NULL THEN 'bad_event_timestamp' END,
   CASE WHEN position_sec IS NOT NULL AND NOT coalesce(abs({_POS}) < 1000000000, false) THEN 'position_overflow' END,
   CASE WHEN value IS NOT NULL AND NOT coalesce(abs({_VAL}) < 100, false) THEN 'value_overflow' END,
   CASE WHEN event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id ORDER BY src_file, src_row) > 1
        THEN 'duplicate_event_id' END
 ], lambda x: x IS NOT NULL)) AS reasons
FROM viewing_events
"""

EVENT_CONSTRAINT_CHECK_SQL = f"SELECT * FROM ({REASONS_SQL}) WHERE len(reasons) > 0"


def quarantine_report(spark: SparkSession, data_dir: str, chunk_rows: int = q.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per file chunk: rows, bad rows and whether the chunk would load."""
    return q.chunk_verdicts(q.event_reasons(inputs.raw_events(spark, data_dir)), chunk_rows)


QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT src_file, (src_row - 1) // 100000 AS chunk, count(*) AS rows,
       count(*) FILTER (WHERE len(reasons) > 0) AS bad_rows,
       count(*) FILTER (WHERE len(reasons) > 0) = 0 AS accepted
FROM ({REASONS_SQL}) GROUP BY 1, 2
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of NULLs in every column of the stored event table."""
    return q.null_profile(inputs.raw_events(spark, data_dir))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS total_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_share "
    f"FROM viewing_events"
    for c in EVENT_COLUMNS + LINEAGE_COLUMNS
)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose event count is over twice or under half the mean of the seven days before."""
    timed = inputs.events(spark, data_dir).filter(F.col("event_time").isNotNull())
    return q.volume_anomalies(timed.select(F.col("event_date").alias("day")))


VOLUME_ANOMALIES_SQL = f"""
WITH c AS (SELECT event_date AS day, count(*) AS n FROM ({CANONICAL_EVENTS_SQL})
           WHERE event_time IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM c),
      generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
f AS (SELECT s.day, coalesce(c.n, 0) AS row_count,
             coalesce(sum(coalesce(c.n, 0)) OVER (ORDER BY s.day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS trailing_mean,
             row_number() OVER (ORDER BY s.day) AS k
      FROM s LEFT JOIN c ON c.day = s.day)
SELECT day, row_count, trailing_mean,
       CASE WHEN row_count > 2 * trailing_mean THEN 'high' ELSE 'low' END AS direction
FROM f WHERE k > 7 AND (row_count > 2 * trailing_mean OR row_count < trailing_mean / 2)
"""


def idle_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of idle gaps between consecutive events of a user and movie."""
    gaps = q.idle_gaps(inputs.events(spark, data_dir), ["user_id", "movie_id"])
    return q.histogram(gaps, "gap_sec", q.IDLE_GAP_BOUNDS, "gaps")


def _bucket_sql(col: str, bounds: list[int]) -> str:
    arms = " ".join(f"WHEN {col} >= {lo} THEN {lo}" for lo in sorted(bounds, reverse=True))
    return f"CAST(CASE {arms} END AS BIGINT)"


IDLE_GAP_PROFILE_SQL = f"""
SELECT {_bucket_sql('gap', q.IDLE_GAP_BOUNDS)} AS bucket_lo, count(*) AS gaps
FROM (SELECT (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id, movie_id ORDER BY event_time))) / 1e6 AS gap
      FROM ({CANONICAL_EVENTS_SQL}) WHERE event_time IS NOT NULL)
WHERE gap IS NOT NULL GROUP BY 1
"""


def orphan_movie_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of event, link, rating and tag data whose movie is not in the catalogue."""
    tables = {
        name: read_table(spark, data_dir, name).select("movie_id")
        for name in ("viewing_events", "movie_links", "ratings", "tags")
    }
    return find_orphans(read_table(spark, data_dir, "movies"), tables)


ORPHAN_MOVIE_REFS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, movie_id, count(*) AS rows FROM {t} "
    f"WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"
    for t in ("viewing_events", "movie_links", "ratings", "tags")
)
