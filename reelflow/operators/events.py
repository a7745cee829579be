"""Raw events to the canonical event shape, and row-level event utilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.once import with_computed
from reelflow.functions.text import blank_to_null, clean_label
from reelflow.functions.times import event_time_reason, parse_event_time, utc_date
from reelflow.schemas import EVENT_COLUMNS

# A position whose magnitude reaches this does not fit decimal(10,1).
POSITION_LIMIT = 10**9
# A rating value whose magnitude reaches this does not fit decimal(4,2).
VALUE_LIMIT = 100
SEGMENT_SECONDS = 300

CANONICAL_COLUMNS = [
    "src_file", "src_row", "event_id", "user_id", "movie_id", "movie_title", "genre",
    "session_id", "event_type", "event_time", "event_date", "position_sec", "segment_index",
    "duration_sec", "session_seq", "total_sessions", "device", "tag_value", "value",
]


def normalize_event_times(raw: DataFrame) -> DataFrame:
    """One row per raw row: the parsed UTC ``event_time`` and why it is unusable, if it is."""
    ts = parse_event_time("event_timestamp")
    return raw.select(
        "src_file",
        "src_row",
        "event_id",
        ts.alias("event_time"),
        event_time_reason("event_timestamp", ts).alias("reason"),
    )


def rounded_position(c):
    """Position rounded half up to one decimal; NULL when it would overflow decimal(10,1)."""
    r = F.round(c.try_cast("decimal(38,6)"), 1)
    return F.when(F.abs(r) < POSITION_LIMIT, r).cast("decimal(10,1)")


def rounded_value(c):
    """Rating value rounded half up to two decimals; NULL when it would overflow decimal(4,2)."""
    r = F.round(c.try_cast("decimal(38,6)"), 2)
    return F.when(F.abs(r) < VALUE_LIMIT, r).cast("decimal(4,2)")


def canonical_events(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type raw event rows into the canonical event shape all analytics read.

    One output row per input row, no shuffle. Text columns
    turn empty text into NULL; ``event_type`` and ``device`` are trimmed and
    lower-cased; positions and values are rounded into their table types; a
    missing segment is derived from the rounded position. ``extra`` columns
    of the input are carried along unchanged.
    """
    raw = with_computed(raw, {"event_time": parse_event_time("event_timestamp")})
    pos = rounded_position(F.col("position_sec"))
    segment = F.coalesce(
        F.col("segment_index"), F.floor(pos / SEGMENT_SECONDS).cast("int")
    )
    return raw.select(
        "src_file",
        "src_row",
        "event_id",
        "user_id",
        "movie_id",
        blank_to_null(F.col("movie_title")).alias("movie_title"),
        blank_to_null(F.col("genre")).alias("genre"),
        blank_to_null(F.col("session_id")).alias("session_id"),
        clean_label(F.col("event_type")).alias("event_type"),
        "event_time",
        utc_date(F.col("event_time")).alias("event_date"),
        pos.alias("position_sec"),
        segment.alias("segment_index"),
        "duration_sec",
        "session_seq",
        "total_sessions",
        clean_label(F.col("device")).alias("device"),
        blank_to_null(F.col("tag_value")).alias("tag_value"),
        rounded_value(F.col("value")).alias("value"),
        *(extra or []),
    )


def timed_events(events: DataFrame) -> DataFrame:
    """Canonical events that carry a usable event time."""
    return events.filter(F.col("event_time").isNotNull())


def dedupe_viewing_events(raw: DataFrame) -> DataFrame:
    """One row per event id: the first copy in (src_file, src_row) order, with copy counts.

    ``conflicting`` is true when two copies differ in any event column, NULLs
    equal to each other. Implemented as one aggregation: the first copy is a
    ``min_by`` over the file position, and disagreement is detected by
    counting distinct hashes of the event columns — the shuffle is a partial
    aggregate, so an event id with many copies never gathers its rows in one
    place.
    """
    order_key = F.struct("src_file", "src_row")
    fingerprint = F.xxhash64(
        *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in EVENT_COLUMNS],
        *[F.col(c).isNull() for c in EVENT_COLUMNS],
    )
    kept = ["src_file", "src_row", "user_id", "movie_id", "session_id", "event_type",
            "event_timestamp", "position_sec"]
    first = F.min_by(F.struct(*kept), order_key)
    agg = raw.groupBy("event_id").agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.min(fingerprint).alias("fp_min"),
        F.max(fingerprint).alias("fp_max"),
    )
    return agg.select(
        "event_id",
        *[F.col(f"first.{c}").alias(c) for c in kept],
        "copies",
        (F.col("fp_min") != F.col("fp_max")).alias("conflicting"),
    )


def lookup_rows(df: DataFrame, time_col: str = "event_time", start=None, end=None, **equal) -> DataFrame:
    """Rows matching every ``column=value`` given and, optionally, start <= time < end.

    Plain filters: on a table partitioned by date and stored sorted by user
    and movie, Spark prunes partitions and skips row groups for them, which is
    what the old per-column indexes served.
    """
    cond = F.lit(True)
    for name, value in equal.items():
        cond = cond & (F.col(name) == F.lit(value))
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(end).cast("timestamp"))
    return df.filter(cond)


def lookup_events(events: DataFrame, user_id: int, start, end) -> DataFrame:
    """One user's canonical events with start <= event_time < end (repeats kept)."""
    return lookup_rows(events, start=start, end=end, user_id=user_id).select(
        "src_file", "src_row", "event_id", "movie_id", "session_id", "event_type",
        "event_time", "position_sec",
    )


def first_in_file_order(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows that come first for their key in (src_file, src_row) order."""
    w = Window.partitionBy(*key).orderBy("src_file", "src_row")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
