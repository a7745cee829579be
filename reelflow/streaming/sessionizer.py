"""The streaming sessionizer: topic records to closed sessions in the sessions table.

Records are parsed with the same operators as batch jobs, watermarked on
event time, deduplicated on request, and merged by ``session_window`` per
user and movie. In append mode a session is emitted once the watermark has
passed its last event plus the gap. Each non-empty micro-batch is appended to
a staging folder named by its batch id and then upserted into the
day-partitioned sessions table, so a batch replayed after a failure changes
nothing. Offsets and session state live in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelflow.operators.enrich import enrich_sessions
from reelflow.operators.messages import canonical_topic_events, parse_topic_records
from reelflow.sinks.sessions import upsert_sessions

# With one stateful operator, decide lateness by the batch's own watermark (not the previous batch's).
LATE_ROWS_BY_CURRENT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
GAP = "30 minutes"
DELAY = "10 minutes"
TRIGGER = "30 seconds"


def topic_events(records: DataFrame) -> DataFrame:
    """Timed canonical events of accepted topic records (batch or streaming)."""
    events = canonical_topic_events(parse_topic_records(records))
    return events.filter(F.col("event_time").isNotNull())


def dedupe_key() -> F.Column:
    """A record's identity: its event id (v2) or its exact value bytes (v1)."""
    return F.coalesce(F.col("event_id").cast("string"), F.hex("value_bytes"))


def session_stream(records: DataFrame, gap: str = GAP, delay: str = DELAY, dedupe: bool = False) -> DataFrame:
    """Closed sessions per (user_id, movie_id) of a stream of topic records.

    With ``dedupe`` a repeated record is dropped while the watermark keeps its
    first copy in state; this also drops rows behind the watermark that the
    session window alone would still accept, so it is opt-in.
    """
    events = topic_events(records).withWatermark("event_time", delay)
    if dedupe:
        events = events.withColumn("_identity", dedupe_key()).dropDuplicatesWithinWatermark(["_identity"])
    return events.groupBy("user_id", "movie_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("start_ts"),
        F.max("event_time").alias("end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(F.coalesce(F.col("event_type") == "complete", F.lit(False))).alias("completed"),
        F.max(F.col("position_sec").try_cast("decimal(20,6)")).alias("max_position"),
        F.max("duration_sec").alias("max_duration_sec"),
        F.max("position_sec").alias("max_position_sec"),
    ).drop("session_window")


def staged(batch: DataFrame, batch_id: int, root: str) -> DataFrame | None:
    """Append a micro-batch to the staging folder under its batch id, once, and return its rows from there.

    None if it has no rows. A batch that was staged before a failure is computed again all the same,
    since that is what brings the stream's state up to date.
    """
    spark = batch.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{root}/batch_id={batch_id}/attempt=*/_SUCCESS")
    batch.persist()
    try:
        if batch.isEmpty():
            return None
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        if found:
            batch.write.format("noop").mode("overwrite").save()
            return spark.read.parquet(found[0].getPath().getParent().toString())
        attempt = f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(attempt)
        return spark.read.parquet(attempt)
    finally:
        batch.unpersist()


def start_with(spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]) -> StreamingQuery:
    """Start a query under session settings of its own, which it keeps; the session's are restored."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_sessionizer(
    spark: SparkSession,
    records: DataFrame,
    checkpoint_dir: str,
    staging_root: str,
    sessions_root: str,
    movies: DataFrame | None = None,
    runtimes: DataFrame | None = None,
    trigger: str | None = TRIGGER,
    dedupe: bool = False,
) -> StreamingQuery:
    """Start the sessionizer on a record stream; ``trigger=None`` drains what is available and stops.

    With the catalogue given, closed sessions are enriched and upserted into
    the sessions table on (user_id, movie_id, start_ts); the staging folder
    always receives each non-empty micro-batch under its batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = staged(batch, batch_id, staging_root)
        if rows is not None and movies is not None and runtimes is not None:
            stamp = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
            upsert_sessions(spark, sessions_root, enrich_sessions(rows, movies, runtimes, stamp), batch=(checkpoint_dir, batch_id))

    sessions = session_stream(records, dedupe=dedupe)
    writer = sessions.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return start_with(spark, writer, {} if dedupe else LATE_ROWS_BY_CURRENT_WATERMARK)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows the stateful operators dropped, summed over the query's retained progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
