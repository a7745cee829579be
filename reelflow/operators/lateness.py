"""What the watermark of a recorded topic was at any minute, and what late records did to sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
GAP_SEC = 1800
DELAY_SEC = 600


def minute(time_col: str) -> Column:
    """The live micro-batch of a record: the minute in which it became available."""
    return F.date_trunc("minute", time_col)


def recorded_watermarks(events: DataFrame, delay_sec: int = DELAY_SEC) -> DataFrame:
    """(batch, watermark_us, before_us) for every minute in which ``events`` became available.

    A minute's watermark is the greatest event time of all earlier minutes less the delay, NULL for the
    first; ``before_us`` is that of the minute before. The ordered window runs over one row per minute.
    """
    latest = events.groupBy(minute("received_at").alias("batch")).agg(F.max(F.unix_micros("event_time")).alias("latest"))
    order = Window.orderBy("batch")
    marks = latest.withColumn("watermark_us", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)) - delay_sec * MICROS)
    return marks.withColumn("before_us", F.lag("watermark_us").over(order)).drop("latest")


def late_records(events: DataFrame, marks: DataFrame, gap_sec: int = GAP_SEC) -> DataFrame:
    """Events whose time plus the gap was not after the watermark when they arrived, with that ``watermark``."""
    marked = events.withColumn("batch", minute("received_at")).join(marks, "batch")
    late = marked.where(F.unix_micros("event_time") + gap_sec * MICROS <= F.col("watermark_us"))
    return late.withColumn("watermark", F.timestamp_micros("watermark_us"))


def split_sessions(events: DataFrame, pieces: DataFrame, marks: DataFrame, gap_sec: int = GAP_SEC, delay_sec: int = DELAY_SEC) -> DataFrame:
    """Per session of all ``events``: how many stream sessions (``pieces``) it holds, and its latest record.

    Sessions are per user and movie. ``late_us`` is the greatest lateness of a session's records: how far
    the greatest event time of earlier batches lies beyond the record's own, NULL in the first batch.

    Records of a key within one gap-wide slice of time always share a session, so slices are aggregated
    first; ordering a key then takes at most one row per slice and piece, however hot the key.
    """
    keys, gap_us = ["user_id", "movie_id"], gap_sec * MICROS
    timed = events.withColumn("batch", minute("received_at")).join(marks, "batch").withColumn("_t", F.unix_micros("event_time"))
    slices = timed.groupBy(*keys, F.floor(F.col("_t") / gap_us).alias("_slice")).agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"),
        F.max(F.col("watermark_us") + F.lit(delay_sec * MICROS) - F.col("_t")).alias("_late"),
    ).select(*keys, "_from", "_to", "_late", F.lit(0).alias("_piece"))
    start = F.unix_micros("start_ts")
    rows = slices.unionByName(pieces.select(
        *keys, start.alias("_from"), start.alias("_to"), F.lit(None).cast("bigint").alias("_late"), F.lit(1).alias("_piece")))
    line = Window.partitionBy(*keys).orderBy("_from", "_piece")
    before = F.max("_to").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("_from") - before > gap_us, F.lit(True)).cast("int")
    return rows.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(line.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(*keys, "_session").agg(
        F.timestamp_micros(F.min("_from")).alias("start_ts"), F.sum("_piece").alias("pieces"), F.max("_late").alias("late_us")
    ).drop("_session")
