"""Stream results over the recorded topic and platform feeds.

The stored tables are read as streams by the jobs in ``reelflow.streaming``, which write their sessions to
tables; these are returned. Records are judged by the watermark of the minute in which the broker made
them available, so the sessions are those of a stream with one micro-batch a minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.audit import in_windows
from reelflow.operators.enrich import SESSIONS_TABLE_COLUMNS, enrich_sessions
from reelflow.operators.lateness import DELAY_SEC, GAP_SEC, MICROS, late_records, recorded_watermarks, split_sessions
from reelflow.operators.messages import parse_topic_records, topic_event_times
from reelflow.operators.platforms import normalize_platforms
from reelflow.plans import inputs
from reelflow.plans.delivery import TOPIC_EVENTS_SQL
from reelflow.session import new_run_dir
from reelflow.sinks.tables import replace_table
from reelflow.sources.tables import read_table
from reelflow.streaming.backlog import sessions_of_backlog
from reelflow.streaming.sessionizer import dedupe_key, topic_events
from reelflow.streaming.sources import stored_stream

SESSION_OUTPUT = ["user_id", "movie_id", "start_ts", "end_ts", "event_count", "completed", "max_position_sec"]


def recorded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All timed events of the recorded topic."""
    return topic_events(read_table(spark, data_dir, "topic_records"))


def recorded_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When those events happened and became available."""
    return topic_event_times(parse_topic_records(read_table(spark, data_dir, "topic_records"))).where("event_time is not null")


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same events as a stream."""
    return topic_events(stored_stream(spark, data_dir, "topic_records"))


def stored_marks(events: DataFrame, out_root: str) -> DataFrame:
    return replace_table(recorded_watermarks(events), f"{out_root}/watermarks")


def topic_sessions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The table of sessions that the stream builds from the recorded topic."""
    run = new_run_dir(spark, "topic_sessions")
    return sessions_of_backlog(event_stream(spark, data_dir), stored_marks(recorded_times(spark, data_dir), run), run, **options)


def stream_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user and movie that the streaming sessionizer writes over the recorded topic."""
    return topic_sessions(spark, data_dir).select(*SESSION_OUTPUT)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records the watermark drops from session building, with the watermark they missed."""
    events = recorded_events(spark, data_dir)
    return late_records(events, recorded_watermarks(recorded_times(spark, data_dir))).select("partition", "offset", "user_id", "movie_id", "event_time", "watermark")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user, across movies, that the stream writes over the recorded topic."""
    return topic_sessions(spark, data_dir, keys=["user_id"]).select(
        "user_id", "start_ts", "end_ts", "event_count", "completed", "max_position_sec", "movie_count")


def first_copies(events: DataFrame) -> DataFrame:
    """(identity, first) of records that arrived more than once: where the first copy stands."""
    arrival = F.struct("received_at", "partition", "offset")
    return events.groupBy(dedupe_key().alias("identity")).agg(F.min(arrival).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def stream_dedup_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the sessionizer when repeated records, and records behind the watermark, are left out."""
    run = new_run_dir(spark, "topic_sessions")
    recorded = recorded_events(spark, data_dir)
    copies = replace_table(first_copies(recorded), f"{run}/first_copies")
    events = event_stream(spark, data_dir).join(copies, dedupe_key() == copies["identity"], "left")
    events = events.where("first is null or first = struct(received_at, partition, offset)").drop("identity", "first")
    return sessions_of_backlog(events, stored_marks(recorded_times(spark, data_dir), run), run, drop_behind=True).select(*SESSION_OUTPUT)


def stream_enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table as the stream writes it: enriched with the static catalogue."""
    movies, runtimes = inputs.movies(spark, data_dir), inputs.runtimes(spark, data_dir)

    def rows_of(sessions: DataFrame) -> DataFrame:
        return enrich_sessions(sessions, movies, runtimes, dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    return topic_sessions(spark, data_dir, rows_of=rows_of).select(*SESSIONS_TABLE_COLUMNS)


def stream_platform_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all platform feeds from one stream, each platform with its own idle gap."""
    run, specs = new_run_dir(spark, "platform_sessions"), read_table(spark, data_dir, "platform_specs")
    events = lambda feed: normalize_platforms(feed, specs, extra=["received_at"]).events
    marks = stored_marks(events(read_table(spark, data_dir, "platform_events")), run)
    longest = specs.agg(F.max("idle_gap_sec")).first()[0] or GAP_SEC
    found = sessions_of_backlog(
        events(stored_stream(spark, data_dir, "platform_events")), marks, run, ["platform", "user_id", "movie_id"], longest_gap_sec=longest)
    return found.select("platform", "user_id", "movie_id", "start_ts", "end_ts", "event_count", "completed")


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failure experiment: sessions that late events split in the stream, and how late those came."""
    events, marks = recorded_events(spark, data_dir), recorded_watermarks(recorded_times(spark, data_dir))
    whole = split_sessions(events, topic_sessions(spark, data_dir), marks)
    experiments = read_table(spark, data_dir, "experiments")
    split = F.col("pieces") > 1
    counts = in_windows(whole, experiments, "start_ts").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(split).alias("split_sessions"),
        F.sum(F.when(split, F.col("pieces"))).alias("stream_pieces"),
        (F.max(F.when(split, F.col("late_us"))) / MICROS).alias("max_late_sec"),
    )
    return experiments.select("experiment_id", "scenario").join(counts, "experiment_id", "left").fillna(
        0, ["sessions", "split_sessions", "stream_pieces"])


STREAM_LATE_EVENTS_SQL = f"""
WITH ev AS (
  SELECT *, date_trunc('minute', received_at) AS b FROM ({TOPIC_EVENTS_SQL}) WHERE event_time IS NOT NULL
), per_batch AS (
  SELECT b, max(epoch_us(event_time)) AS m FROM ev GROUP BY b
), marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {DELAY_SEC * 1_000_000} AS wm
  FROM per_batch
)
SELECT partition, "offset", user_id, movie_id, event_time,
       timezone('UTC', make_timestamp(wm)) AS watermark
FROM ev JOIN marks USING (b)
WHERE wm IS NOT NULL AND epoch_us(event_time) + {GAP_SEC * 1_000_000} <= wm
"""
