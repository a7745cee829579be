"""Topic and delivery jobs: parsing, failure audits, balance, lateness and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import audit as au
from reelflow.operators import messages as msg
from reelflow.operators.backlog import consumer_backlog as measure_backlog
from reelflow.operators.sessions import session_diff as diff_sessions
from reelflow.operators.sessions import gap_sessions, sessionize
from reelflow.plans import inputs
from reelflow.plans.sql_statements import CANONICAL_EVENTS_SQL, event_time_sql, gap_sessions_sql
from reelflow.session import new_run_dir
from reelflow.sinks.tables import replace_table, write_table
from reelflow.sinks.topic import publish_file_topic
from reelflow.sources.tables import read_table
from reelflow.streaming.sources import DEFAULT_TOPIC

PARSED_OUTPUT = msg.PARSED_COLUMNS


def topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic records of both versions as canonical topic events."""
    parsed = msg.parse_topic_records(read_table(spark, data_dir, "topic_records"))
    return msg.canonical_topic_events(parsed)


def parse_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records of both event versions as canonical events; rejected ones are written with their reason."""
    return parse_topic(spark, data_dir, new_run_dir(spark, "topic_parse"))


def parse_topic(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Accepted topic records; the table ``rejected_records`` under ``out_root`` is replaced by the others."""
    parsed = msg.parse_topic_records(read_table(spark, data_dir, "topic_records"))
    replace_table(msg.rejected_records(parsed), f"{out_root}/rejected_records")
    return msg.canonical_topic_events(parsed).select(*PARSED_OUTPUT)


_TEXT = "trim(try(decode(value)))"
_QUOTED = f"regexp_replace({_TEXT}, '([:\\[,]\\s*)(-?Infinity|NaN)(\\s*[,}}\\]])', '\\1\"\\2\"\\3', 'g')"

TOPIC_EVENTS_SQL = f"""
WITH r AS (
  SELECT partition, "offset", "timestamp", {_QUOTED} AS j FROM topic_records
  WHERE starts_with({_TEXT}, '{{') AND json_valid({_QUOTED})
), f AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN json_exists(j, '$.event_ts') THEN 1 ELSE 2 END AS version,
         json_extract_string(j, '$.event_id') AS event_id,
         json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.movie_id') AS movie_id,
         json_extract_string(j, '$.session_id') AS session_id,
         json_extract_string(j, '$.event_type') AS event_type,
         json_extract_string(j, '$.event_timestamp') AS event_timestamp,
         json_extract_string(j, '$.event_ts') AS event_ts,
         json_extract_string(j, '$.position_sec') AS position_sec
  FROM r
)
SELECT partition, "offset", version,
       CASE WHEN version = 2 THEN TRY_CAST(event_id AS BIGINT) END AS event_id,
       TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(movie_id AS BIGINT) AS movie_id,
       session_id, nullif(lower(trim(event_type)), '') AS event_type,
       CASE WHEN version = 1 THEN
            CASE WHEN TRY_CAST(event_ts AS DECIMAL(38,6)) >= 0 AND TRY_CAST(event_ts AS DECIMAL(38,6)) < 253402300800
                 THEN timezone('UTC', make_timestamp(CAST(TRY_CAST(event_ts AS DECIMAL(38,6)) * 1000000 AS BIGINT))) END
            ELSE {event_time_sql('event_timestamp')} END AS event_time,
       TRY_CAST(position_sec AS DOUBLE) AS position_sec,
       "timestamp" AS received_at
FROM f
"""

PARSE_TOPIC_EVENTS_SQL = TOPIC_EVENTS_SQL


def _sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.events(spark, data_dir).select("event_id", "event_time", "user_id", "movie_id",
                                                 "event_type", "position_sec", "duration_sec")


def failure_experiment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``failure_experiments`` table: sent, received, duplicates, losses and largest lag of each."""
    received = topic_events(spark, data_dir).filter(F.col("version") == 2)
    audit = au.failure_experiment_audit(
        read_table(spark, data_dir, "experiments"), _sent(spark, data_dir), received
    )
    return replace_table(audit, f"{new_run_dir(spark, 'delivery')}/failure_experiments")


_SENT_SQL = f"""
SELECT e.experiment_id, event_id, {event_time_sql('event_timestamp')} AS event_time
FROM viewing_events v JOIN experiments e
  ON {event_time_sql('v.event_timestamp')} >= e.started_at
 AND (e.ended_at IS NULL OR {event_time_sql('v.event_timestamp')} < e.ended_at)
"""

FAILURE_EXPERIMENT_AUDIT_SQL = f"""
WITH s AS ({_SENT_SQL}),
sid AS (SELECT experiment_id, event_id, count(*) AS n, min(event_time) AS first_sent FROM s GROUP BY 1, 2),
rv AS (SELECT event_id, count(*) AS n, min(received_at) AS first_recv
       FROM ({TOPIC_EVENTS_SQL}) WHERE version = 2 AND event_id IS NOT NULL GROUP BY 1),
a AS (SELECT sid.experiment_id, sum(sid.n) AS sent, coalesce(sum(rv.n), 0) AS recv,
             count(rv.n) AS recv_ids, count(*) FILTER (WHERE rv.n IS NULL) AS lost,
             max(CASE WHEN rv.n IS NOT NULL THEN floor((epoch_us(rv.first_recv) - epoch_us(sid.first_sent)) / 1000000) END) AS lag
      FROM sid LEFT JOIN rv ON rv.event_id = sid.event_id GROUP BY 1)
SELECT e.experiment_id, e.scenario, e.started_at, e.ended_at,
       CAST(coalesce(a.sent, 0) AS BIGINT) AS events_sent, CAST(coalesce(a.recv, 0) AS BIGINT) AS events_received,
       CAST(coalesce(a.recv, 0) - coalesce(a.recv_ids, 0) AS BIGINT) AS duplicate_count,
       CAST(coalesce(a.lost, 0) AS BIGINT) AS lost_count, CAST(a.lag AS INTEGER) AS max_lag_seconds, e.notes
FROM experiments e LEFT JOIN a ON a.experiment_id = e.experiment_id
"""


def _windowed_topic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    v2 = topic_events(spark, data_dir).filter(F.col("version") == 2)
    windowed = au.in_windows(v2.filter(F.col("event_time").isNotNull()), read_table(spark, data_dir, "experiments"))
    return windowed


def event_count_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: events sent against the sum of session counts built from the topic."""
    windowed = _windowed_topic_sessions(spark, data_dir)
    counted = gap_sessions(windowed, ["experiment_id", "user_id", "movie_id"], with_position=False)
    return au.event_count_balance(
        read_table(spark, data_dir, "experiments"), _sent(spark, data_dir), counted
    )


EVENT_COUNT_BALANCE_SQL = f"""
WITH s AS (SELECT experiment_id, count(*) AS sent FROM ({_SENT_SQL}) GROUP BY 1),
t AS (SELECT e.experiment_id, count(*) AS counted FROM ({TOPIC_EVENTS_SQL}) p JOIN experiments e
        ON p.event_time >= e.started_at AND (e.ended_at IS NULL OR p.event_time < e.ended_at)
      WHERE p.version = 2 GROUP BY 1)
SELECT e.experiment_id, CAST(coalesce(s.sent, 0) AS BIGINT) AS sent, CAST(coalesce(t.counted, 0) AS BIGINT) AS counted,
       CAST(coalesce(s.sent, 0) - coalesce(t.counted, 0) AS BIGINT) AS difference
FROM experiments e LEFT JOIN s ON s.experiment_id = e.experiment_id LEFT JOIN t ON t.experiment_id = e.experiment_id
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of delivery delay behind event time."""
    return au.lateness_profile(topic_events(spark, data_dir))


_DELAY_SQL = f"""
SELECT received_at, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS d
FROM ({TOPIC_EVENTS_SQL}) WHERE event_time IS NOT NULL
"""

LATENESS_PROFILE_SQL = f"""
SELECT CAST(CASE WHEN d >= 10800 THEN 10800 WHEN d >= 3600 THEN 3600 WHEN d >= 2400 THEN 2400
                 WHEN d >= 1800 THEN 1800 WHEN d >= 600 THEN 600 WHEN d >= 60 THEN 60
                 WHEN d >= 10 THEN 10 WHEN d >= 0 THEN 0 END AS BIGINT) AS bucket_lo,
       count(*) AS records
FROM ({_DELAY_SQL}) GROUP BY 1
"""


def stream_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, mean and largest delivery lag per 10-minute bucket of broker time."""
    return au.stream_lag(topic_events(spark, data_dir))


STREAM_LAG_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS bucket_start, count(*) AS records,
       avg(d) AS mean_lag_sec, max(d) AS max_lag_sec
FROM ({_DELAY_SQL}) GROUP BY 1
"""


def session_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions missing, duplicated or unexpected in what the topic delivered."""
    experiments = read_table(spark, data_dir, "experiments")
    sent = au.within_any_window(_sent(spark, data_dir).filter(F.col("event_time").isNotNull()), experiments)
    expected = sessionize(sent)
    v2 = topic_events(spark, data_dir).filter(F.col("version") == 2)
    actual = sessionize(v2)
    return diff_sessions(expected, actual)


def publish_events(spark: SparkSession, data_dir: str, rate_per_sec: int = 0) -> DataFrame:
    """Raw event rows published as keyed JSON records to a fresh file topic, read back.

    A whole stored table is published without a limit unless ``rate_per_sec`` is given. The records are
    stored first, since publishing reads them several times and encoding them costs more than that.
    """
    root = new_run_dir(spark, "topic")
    write_table(msg.encode_events(inputs.raw_events(spark, data_dir)), f"{root}/encoded")
    publish_file_topic(spark, spark.read.parquet(f"{root}/encoded"), root, rate_per_sec=rate_per_sec)
    return spark.read.parquet(f"{root}/{DEFAULT_TOPIC}").select("key", "value", "partition")


def republish_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the failure experiments: publish every event again that was sent but never delivered."""
    received = topic_events(spark, data_dir).where("version = 2")
    lost = au.lost_events(inputs.raw_events(spark, data_dir), read_table(spark, data_dir, "experiments"), received)
    out = new_run_dir(spark, "republish")
    records = replace_table(msg.encode_events(lost), f"{out}/lost_events")
    publish_file_topic(spark, records, out, rate_per_sec=0)
    return records.select("event_id", "key", "value")


LOST_EVENT_IDS_SQL = f"""
SELECT DISTINCT event_id FROM ({_SENT_SQL}) WHERE event_id IS NOT NULL
EXCEPT SELECT event_id FROM ({TOPIC_EVENTS_SQL}) WHERE version = 2
"""


_DIFF_KEY = "user_id, movie_id, start_ts, end_ts, event_count"

SESSION_DIFF_SQL = f"""
WITH e AS (
  SELECT {_DIFF_KEY}, count(*) AS n FROM ({gap_sessions_sql(f"""
      SELECT c.* FROM ({CANONICAL_EVENTS_SQL}) c
      WHERE EXISTS (SELECT 1 FROM experiments x WHERE c.event_time >= x.started_at
                    AND (x.ended_at IS NULL OR c.event_time < x.ended_at))""")})
  GROUP BY ALL
), a AS (
  SELECT {_DIFF_KEY}, count(*) AS n FROM ({gap_sessions_sql(f"SELECT * FROM ({TOPIC_EVENTS_SQL}) WHERE version = 2")})
  GROUP BY ALL
), j AS (
  SELECT coalesce(e.user_id, a.user_id) AS user_id, coalesce(e.movie_id, a.movie_id) AS movie_id,
         coalesce(e.start_ts, a.start_ts) AS start_ts, coalesce(e.end_ts, a.end_ts) AS end_ts,
         coalesce(e.event_count, a.event_count) AS event_count,
         coalesce(e.n, 0) AS en, coalesce(a.n, 0) AS an
  FROM e FULL OUTER JOIN a
    ON e.user_id IS NOT DISTINCT FROM a.user_id AND e.movie_id IS NOT DISTINCT FROM a.movie_id
   AND e.start_ts = a.start_ts AND e.end_ts = a.end_ts AND e.event_count = a.event_count
)
SELECT user_id, movie_id, start_ts, end_ts, event_count,
       CASE WHEN an < en THEN 'missing' WHEN an > en AND en > 0 THEN 'duplicate' ELSE 'unexpected' END AS status,
       CAST(CASE WHEN an < en THEN en - an WHEN en > 0 THEN an - en ELSE an END AS BIGINT) AS copies
FROM j WHERE an <> en
"""


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a consumer sized for the topic's mean load falls behind at peaks, per 10 minutes."""
    return measure_backlog(read_table(spark, data_dir, "topic_records"))


CONSUMER_BACKLOG_SQL = """
WITH r AS (SELECT epoch_us("timestamp") AS moment, epoch_us("timestamp") // 600000000 AS bucket,
                  row_number() OVER (ORDER BY "timestamp") AS place FROM topic_records),
a AS (SELECT bucket, count(*) AS arrived FROM r GROUP BY 1),
c AS (SELECT CAST(ceil(sum(arrived) / count(*)) AS BIGINT) AS capacity, min(bucket) AS first, max(bucket) + count(*) AS last FROM a),
t AS (SELECT unnest(generate_series(first, last)) AS bucket, capacity FROM c),
s AS (SELECT t.bucket, coalesce(arrived, 0) AS arrived, sum(coalesce(arrived, 0)) OVER w AS total,
             sum(coalesce(arrived, 0) - capacity) OVER w AS balance
      FROM t LEFT JOIN a ON a.bucket = t.bucket WINDOW w AS (ORDER BY t.bucket)),
l AS (SELECT *, balance - least(0, min(balance) OVER (ORDER BY bucket)) AS backlog FROM s),
p AS (SELECT *, lag(backlog, 1, 0) OVER (ORDER BY bucket) AS earlier FROM l)
SELECT make_timestamptz(p.bucket * 600000000) AS bucket_start, arrived, CAST(arrived + earlier - backlog AS BIGINT) AS processed,
       CAST(backlog AS BIGINT) AS backlog, ((p.bucket + 1) * 600000000 - moment) / 1e6 AS oldest_wait_sec
FROM p LEFT JOIN r ON backlog > 0 AND r.place = total - backlog + 1
WHERE arrived > 0 OR earlier > 0
"""
