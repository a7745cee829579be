"""Delivery audits: what was sent against what the topic delivered, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.times import parse_event_time
from reelflow.operators.quality import LATENESS_BOUNDS, histogram


def in_windows(timed: DataFrame, experiments: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows whose time lies in an experiment window [started_at, ended_at), tagged with its id.

    Experiments are few and fixed, so the window table is broadcast; a NULL
    end means the window never closes.
    """
    windows = experiments.select("experiment_id", "started_at", "ended_at")
    t = F.col(time_col)
    cond = (t >= F.col("started_at")) & (F.col("ended_at").isNull() | (t < F.col("ended_at")))
    return timed.join(F.broadcast(windows), cond).drop("started_at", "ended_at")


def within_any_window(timed: DataFrame, experiments: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows whose time lies in at least one experiment window (a broadcast semi join)."""
    windows = experiments.select("started_at", "ended_at")
    t = F.col(time_col)
    cond = (t >= F.col("started_at")) & (F.col("ended_at").isNull() | (t < F.col("ended_at")))
    return timed.join(F.broadcast(windows), cond, "left_semi")


def failure_experiment_audit(experiments: DataFrame, sent: DataFrame, received: DataFrame) -> DataFrame:
    """Per experiment: events sent and received, duplicates, losses and the largest lag.

    ``sent`` has event_id and event_time; ``received`` has event_id and
    received_at (v2 topic events). Both sides are reduced to one row per
    (experiment, event id) before they meet, so repeated ids never multiply.
    """
    sent_w = in_windows(sent.filter(F.col("event_time").isNotNull()), experiments)
    sent_ids = sent_w.groupBy("experiment_id", "event_id").agg(
        F.count(F.lit(1)).alias("_sent_rows"), F.min("event_time").alias("_first_sent")
    )
    recv_ids = received.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_recv_rows"), F.min("received_at").alias("_first_recv")
    )
    per_id = sent_ids.join(recv_ids, "event_id", "left")
    lag = F.floor(
        (F.unix_micros("_first_recv") - F.unix_micros("_first_sent")) / F.lit(1_000_000)
    )
    agg = per_id.groupBy("experiment_id").agg(
        F.sum("_sent_rows").alias("events_sent"),
        F.coalesce(F.sum("_recv_rows"), F.lit(0)).alias("events_received"),
        F.count("_recv_rows").alias("_distinct_received"),
        F.count_if(F.col("_recv_rows").isNull()).alias("lost_count"),
        F.max(F.when(F.col("_recv_rows").isNotNull(), lag)).cast("int").alias("max_lag_seconds"),
    )
    return experiments.join(agg, "experiment_id", "left").select(
        "experiment_id",
        "scenario",
        "started_at",
        "ended_at",
        F.coalesce("events_sent", F.lit(0)).cast("bigint").alias("events_sent"),
        F.coalesce("events_received", F.lit(0)).cast("bigint").alias("events_received"),
        (F.coalesce("events_received", F.lit(0)) - F.coalesce("_distinct_received", F.lit(0)))
        .cast("bigint").alias("duplicate_count"),
        F.coalesce("lost_count", F.lit(0)).cast("bigint").alias("lost_count"),
        "max_lag_seconds",
        "notes",
    )


def event_count_balance(experiments: DataFrame, sent: DataFrame, counted_sessions: DataFrame) -> DataFrame:
    """Per experiment: rows sent, the sum of session event counts, and their difference.

    ``counted_sessions`` carries experiment_id and event_count per session.
    """
    sent_n = in_windows(sent.filter(F.col("event_time").isNotNull()), experiments).groupBy(
        "experiment_id"
    ).agg(F.count(F.lit(1)).alias("sent"))
    counted = counted_sessions.groupBy("experiment_id").agg(F.sum("event_count").alias("counted"))
    return (
        experiments.select("experiment_id")
        .join(sent_n, "experiment_id", "left")
        .join(counted, "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
            F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        )
        .withColumn("difference", F.col("sent") - F.col("counted"))
    )


def delivery_delay(topic_events: DataFrame) -> DataFrame:
    """Broker time minus event time, in seconds with fraction, of timed topic events."""
    timed = topic_events.filter(F.col("event_time").isNotNull())
    return timed.withColumn(
        "delay_sec",
        (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6),
    )


def lateness_profile(topic_events: DataFrame) -> DataFrame:
    """Histogram of delivery delay; negative delays fall in the NULL bucket."""
    return histogram(delivery_delay(topic_events), "delay_sec", LATENESS_BOUNDS, "records")


def stream_lag(topic_events: DataFrame, bucket: str = "10 minutes") -> DataFrame:
    """Records, mean and largest delivery lag per bucket of broker time."""
    delayed = delivery_delay(topic_events)
    return delayed.groupBy(F.window("received_at", bucket).start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay_sec").alias("mean_lag_sec"),
        F.max("delay_sec").alias("max_lag_sec"),
    )


def lost_events(raw: DataFrame, experiments: DataFrame, received: DataFrame) -> DataFrame:
    """Raw rows of events sent in an experiment window that the topic never delivered, one per event id.

    ``received`` has the event_id of every accepted record. Of several sent
    rows of an id the first in (src_file, src_row) order is taken.
    """
    timed = raw.where("event_id is not null").withColumn("_sent_at", parse_event_time("event_timestamp"))
    missing = within_any_window(timed, experiments, "_sent_at").join(received.select("event_id"), "event_id", "left_anti")
    first = F.min_by(F.struct(*raw.columns), F.struct("src_file", "src_row"))
    return missing.groupBy(F.col("event_id").alias("_id")).agg(first.alias("first")).select("first.*")
