"""What the streams write over recorded tables equals a plain-Python walk over one-minute micro-batches."""

from __future__ import annotations

import datetime as dt
import pickle

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelflow.operators.lateness import minute
from reelflow.plans import streams as S
from reelflow.streaming.session_state import join_neighbours, pack_slots
from tests.compare import assert_same_rows, norm
from tests.stream_model import simulate

GAP, DELAY = 1800 * 10**6, 600 * 10**6
EPOCH = dt.datetime(1970, 1, 1)


def _rows(df, key_cols):
    pdf = df.select(
        *key_cols, F.unix_micros("event_time").alias("t"), F.unix_micros(minute("received_at")).alias("batch"),
        (F.coalesce(F.col("event_type") == "complete", F.lit(False))).alias("complete"),
        F.col("position_sec").alias("pos"), "movie_id",
    ).collect()
    return [
        {"key": tuple(r[c] for c in key_cols), "t": r["t"], "batch": r["batch"], "complete": r["complete"],
         "pos": r["pos"], "movie": r["movie_id"]}
        for r in pdf
    ]


def _ts(us):
    return EPOCH + dt.timedelta(microseconds=us)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stream_sessions_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    records = S.recorded_events(spark, data_dir)
    sessions, dropped = simulate(_rows(records, ["user_id", "movie_id"]), GAP, DELAY)
    expected = [
        (k[0], k[1], _ts(s[0]), _ts(s[1]), s[2], s[3], None if s[4] is None else round(float(s[4]), 9))
        for k, s in sessions
    ]
    got = S.stream_sessionize(spark, data_dir)
    assert_same_rows([tuple(norm(v) for v in r) for r in got.collect()], expected, "stream_sessionize")
    late = S.stream_late_events(spark, data_dir)
    assert late.count() == len(dropped)


@pytest.mark.parametrize("which", ["sf_mid"])
def test_stream_user_sessions_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    records = S.recorded_events(spark, data_dir)
    sessions, _ = simulate(_rows(records, ["user_id"]), GAP, DELAY)
    expected = [
        (k[0], _ts(s[0]), _ts(s[1]), s[2], s[3], None if s[4] is None else round(float(s[4]), 9),
         len({m for m in s[5] if m is not None}))
        for k, s in sessions
    ]
    got = S.stream_user_sessions(spark, data_dir)
    assert_same_rows([tuple(norm(v) for v in r) for r in got.collect()], expected, "stream_user_sessions")


@pytest.mark.parametrize("which", ["odd_dir"])
def test_dedup_stream_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    records = S.recorded_events(spark, data_dir)
    pdf = records.select(
        "user_id", "movie_id", "event_id", F.hex("value_bytes").alias("v"),
        F.unix_micros("event_time").alias("t"), F.unix_micros(minute("received_at")).alias("batch"),
        F.unix_micros("received_at").alias("r"), "partition", "offset",
        (F.coalesce(F.col("event_type") == "complete", F.lit(False))).alias("complete"),
        F.col("position_sec").alias("pos"),
    ).collect()
    seen, rows = set(), []
    for r in sorted(pdf, key=lambda x: (x["r"], x["partition"], x["offset"])):
        ident = ("id", r["event_id"]) if r["event_id"] is not None else ("v1", r["v"])
        rows.append({"key": (r["user_id"], r["movie_id"]), "t": r["t"], "batch": r["batch"],
                     "complete": r["complete"], "pos": r["pos"], "movie": r["movie_id"],
                     "skip": ident in seen})
        seen.add(ident)
    sessions, _ = simulate(rows, GAP, DELAY, drop_behind=True)
    expected = [(k[0], k[1], _ts(s[0]), _ts(s[1]), s[2], s[3], None if s[4] is None else round(float(s[4]), 9))
                for k, s in sessions]
    got = S.stream_dedup_sessionize(spark, data_dir)
    assert_same_rows([tuple(norm(v) for v in r) for r in got.collect()], expected, "stream_dedup_sessionize")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_late_events_match_sql(spark, request, which):
    from tests.compare import duck, rows_of_duck, rows_of_spark

    data_dir = request.getfixturevalue(which)
    got = S.stream_late_events(spark, data_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(data_dir), S.STREAM_LATE_EVENTS_SQL, got.columns),
                     "stream_late_events")


def test_records_of_a_hot_key_are_joined_before_its_task():
    # Made-up records of one user in one minute: an hour of playing two movies, and a last record without a movie.
    rows = [{"_user_id": 42, "batch": 0, "watermark_us": None, "before_us": None, "gap_us": 1800, "event_time": t, "start_us": t, "end_us": t,
             "event_count": 1, "completed": t == 7, "position_sec": float(t), "duration_sec": None, "movie": t % 2 if t < 3599 else None,
             "slice": t - t % 1800} for t in range(3600)]
    types = {"completed": pa.bool_(), "position_sec": pa.float64(), "duration_sec": pa.int32()}
    batch = pa.RecordBatch.from_pylist(rows, pa.schema([(name, types.get(name, pa.int64())) for name in rows[0]]))
    found = [row for part in join_neighbours(iter([batch])) for row in part.to_pylist()]
    columns = ("start_us", "end_us", "event_count", "completed", "position_sec", "duration_sec")
    assert [tuple(row[c] for c in columns) for row in found] == [(0, 1799, 1800, True, 1799.0, None), (1800, 3599, 1800, False, 3599.0, None)]
    assert [sorted(row["movies"]) for row in found] == [[0, 1], [0, 1]]


def test_records_of_many_keys_reach_the_state_in_few_rows():
    # Made-up records of 1,000 users in two slots; one user id is beyond what a double holds exactly, one is missing.
    users = [2**60 + 1, None, *range(998)]
    times = pa.array(range(1000), pa.timestamp("us", "UTC"))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([i % 2 for i in range(1000)], pa.int32()), pa.array(users), times, pa.array([None, 0.5] * 500), pa.array([[i] for i in range(1000)])],
        names=["_slot", "_user_id", "event_time", "position_sec", "movies"])
    (found,) = pack_slots(iter([batch]))
    assert found["_slot"].to_pylist() == [0, 1] and found["event_time"].cast(pa.int64()).to_pylist() == [998, 999]
    records = [pickle.loads(some) for some in found["records"].to_pylist()]
    assert records[0][0] == (2**60 + 1, 0, None, [0]) and records[1][0] == (None, 1, 0.5, [1])
    assert [len(some) for some in records] == [500, 500]
