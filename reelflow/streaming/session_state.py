"""Sessions of a stream, kept in the state store.

``transformWithState`` hands rows to Python cell by cell, calls it once per group and asks the store several
times for each, which costs far more than joining sessions. So keys are grouped into slots by their hash, and
a slot's records are packed into few rows. A slot holds its keys' open sessions as a map from key and start time to session, so a batch rewrites only the sessions that
it changes. A session is closed when a record of any key in its slot shows that the watermark has passed it,
or else by the slot's timer. A late record that lies between two open sessions of its key merges them.

A stream that works off a recorded topic takes many minutes of it in one micro-batch. To give what it
would have given live, each record can carry the watermark of the minute in which the broker made it
available (``recorded_watermarks``); without, the micro-batch's own watermark counts.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from reelflow.operators.lateness import DELAY_SEC, GAP_SEC, MICROS, minute

# Slots of keys, fixed for the life of a checkpoint. The records that a micro-batch has for a slot are held in
# memory, so raise it where that is more than some 100,000.
SLOTS = 2048
STATE_VALUE = "end_us bigint, gap_us bigint, event_count bigint, completed boolean, max_position double, max_duration_sec int, movies array<bigint>"
FOUND = {
    "start_us": "bigint", "end_us": "bigint", "event_count": "bigint", "completed": "boolean",
    "max_position": "double", "max_duration_sec": "int", "movie_count": "bigint",
}
# How the columns of joined records come about: source column, function and its options.
JOINED = {
    "event_time": ("event_time", "max"), "start_us": ("start_us", "min"), "end_us": ("end_us", "max"), "event_count": ("event_count", "sum"),
    "completed": ("completed", "max"), "position_sec": ("position_sec", "max"), "duration_sec": ("duration_sec", "max"),
    "movies": ("movie", "distinct", pc.CountOptions(mode="only_valid")),
}
STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def merge(session: list, other: list) -> None:
    """Put ``other`` into ``session``; both are [start, end, gap, count, completed, position, duration, movies]."""
    larger = lambda a, b: a if b is None else b if a is None else max(a, b)
    session[1], session[3], session[4] = max(session[1], other[1]), session[3] + other[3], session[4] or other[4]
    session[5], session[6] = larger(session[5], other[5]), larger(session[6], other[6])
    session[7] = sorted({*session[7], *other[7]})


def join_sessions(sessions: list[list]) -> list[list]:
    """Sessions by start, those within their gap of one another joined."""
    out: list[list] = []
    for session in sorted(sessions, key=itemgetter(0, 1)):
        if out and session[0] - out[-1][1] <= session[2]:
            merge(out[-1], session)
        else:
            out.append(session)
    return out


def join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join records of one key, minute and gap-wide slice of time, which surely share a session.

    A hot key then sends a few rows a minute to its task, however many records it has.
    """
    for batch in batches:
        by = [name for name in batch.schema.names if name not in {column for column, *_ in JOINED.values()}]
        found = pa.Table.from_batches([batch]).group_by(by, use_threads=False).aggregate(list(JOINED.values()))
        names = [name for name in by if name != "slice"]
        columns = [found[name] for name in names] + [found[f"{column}_{how}"] for column, how, *_ in JOINED.values()]
        yield from pa.Table.from_arrays(columns, names=[*names, *JOINED]).to_batches()


def pack_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slot with all its records of a batch, pickled, and the latest of their times."""
    def values(column: pa.Array) -> list:
        if pa.types.is_integer(column.type):
            return column.to_pandas(integer_object_nulls=True).tolist()
        return column.to_pylist()

    for batch in batches:
        records, latest = defaultdict(list), {}
        at = batch.schema.names.index("event_time")
        columns = [values(c.cast(pa.int64()) if i == at else c) for i, c in enumerate(batch.columns)]
        for slot, *record in zip(*columns):
            records[slot].append(tuple(record))
            latest[slot] = max(latest.get(slot, record[at - 1]), record[at - 1])
        yield pa.RecordBatch.from_arrays([
            pa.array(records, pa.int32()), pa.array(latest.values(), pa.int64()).cast(batch.schema.field(at).type),
            pa.array([pickle.dumps(some) for some in records.values()], pa.binary()),
        ], names=["_slot", "event_time", "records"])


class KeyedSessions(StatefulProcessor):
    """Open sessions of the keys in one slot; rows in and out have times in microseconds.

    ``keys`` are the key columns with their types.
    """

    def __init__(self, keys: dict[str, str], longest_gap_sec: int):
        self.row, self.width, self.longest_gap_us = Row(*keys, *FOUND), len(keys), longest_gap_sec * MICROS
        self.state_key = ", ".join([*(f"`{name}` {kind}" for name, kind in keys.items()), "start_us bigint"])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.sessions = handle, handle.getMapState("sessions", self.state_key, STATE_VALUE)

    def _stored(self) -> dict[tuple, tuple]:
        """Open sessions by key and start."""
        return {tuple(at): tuple(session) for at, session in self.sessions.iterator()}

    def _wake(self, sessions: dict[tuple, tuple]) -> None:
        """Set the slot's timer to the earliest end of its open sessions."""
        if sessions:
            self.handle.registerTimer(-(-min(end for end, *_ in sessions.values()) // 1000))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # The stream is watermarked with delay and gap together, see ``sessions_by_key``.
        stored, found, sessions, closed = self._stored(), defaultdict(list), defaultdict(list), []
        for at, session in stored.items():
            sessions[at[:-1]].append([at[-1], *session])
        for row in rows:
            for record in pickle.loads(row.records):
                found[record[: self.width]].append(record[self.width :])
        late = lambda session, mark: mark is not None and session[1] + session[2] <= mark

        def close(owner: tuple, mark: int | None) -> None:
            closed.extend((owner, s) for s in sessions[owner] if late(s, mark))
            sessions[owner] = [s for s in sessions[owner] if not late(s, mark)]

        latest = None
        for owner, records in found.items():
            for _, batch in groupby(sorted(records, key=itemgetter(0, 5)), key=itemgetter(0)):
                new = []
                for _, mark, before, gap, _, start, end, count, completed, position, duration, movies in batch:
                    new.append([start, end, gap, count, completed, position, duration, movies])
                live = mark is None and before is None and timerValues.getCurrentWatermarkInMs() > 0
                if live:
                    mark = timerValues.getCurrentWatermarkInMs() * 1000 + self.longest_gap_us
                close(owner, before)
                sessions[owner] = join_sessions(sessions[owner] + [s for s in new if not late(s, mark)])
                latest = mark if latest is None or mark is not None and mark > latest else latest
        for owner in list(sessions):
            close(owner, latest)

        left = {(*owner, start): tuple(session) for owner, some in sessions.items() for start, *session in some}
        for at in stored.keys() - left.keys():
            self.sessions.removeKey(at)
        for at, session in left.items():
            if stored.get(at) != session:
                self.sessions.updateValue(at, session)
        self._wake(left)
        yield from self._rows(closed)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed, stored = timerValues.getCurrentWatermarkInMs() * 1000, self._stored()
        closed = [at for at, (end, *_) in stored.items() if end <= passed]
        found = [(at[:-1], [at[-1], *stored.pop(at)]) for at in closed]
        for at in closed:
            self.sessions.removeKey(at)
        self._wake(stored)
        yield from self._rows(found)

    def _rows(self, sessions: list[tuple[tuple, list]]) -> Iterator[Row]:
        for key, (start, end, _, count, completed, position, duration, movies) in sessions:
            yield self.row(*key, start, end, count, completed, position, duration, len(movies))


def sessions_by_key(
    events: DataFrame, keys: list[str], marks: DataFrame | None = None, *,
    delay_sec: int = DELAY_SEC, longest_gap_sec: int = GAP_SEC, drop_behind: bool = False,
) -> DataFrame:
    """Closed sessions of a stream of canonical events, per ``keys``.

    Events may have their own ``idle_gap_sec``, up to ``longest_gap_sec``. ``marks`` are the topic's
    recorded watermarks. A record counts while its time plus the gap is ahead of the watermark, or with
    ``drop_behind`` only while its time is. Spark would always drop it as soon as its time is behind, so
    Spark's own watermark runs later by the gap, and a session's timer is set to its end without the gap.
    """
    columns = dict(events.dtypes)
    given = lambda name, kind: F.col(name) if name in columns else F.lit(None).cast(kind)
    gap = F.col("idle_gap_sec") if "idle_gap_sec" in columns else F.lit(GAP_SEC)
    delay = f"{delay_sec + longest_gap_sec} seconds"
    rows = events.withColumn("batch", minute("received_at"))
    if marks is None:
        rows = rows.withColumns({c: F.lit(None).cast("bigint") for c in ("watermark_us", "before_us")})
    else:
        rows = rows.join(marks, "batch")
    if drop_behind:
        rows = rows.where("watermark_us is null or unix_micros(event_time) >= watermark_us")
    time, gap_us = F.unix_micros("event_time"), gap.cast("bigint") * MICROS
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")
    rows = rows.select(
        slot.alias("_slot"), *[F.col(k).alias(f"_{k}") for k in keys], F.unix_micros("batch").alias("batch"), "watermark_us", "before_us", gap_us.alias("gap_us"),
        "event_time", time.alias("start_us"), time.alias("end_us"), F.lit(1).cast("bigint").alias("event_count"),
        F.coalesce(F.col("event_type") == "complete", F.lit(False)).alias("completed"),
        given("position_sec", "double").alias("position_sec"), given("duration_sec", "int").alias("duration_sec"), F.col("movie_id").alias("movie"),
    )
    single = rows.withColumn("movies", F.array_compact(F.array("movie"))).drop("movie")
    if marks is not None:
        counted = rows.where("watermark_us is null or end_us + gap_us > watermark_us")
        counted = counted.withColumn("slice", F.expr("coalesce(start_us - pmod(start_us, nullif(gap_us, 0)), start_us)"))
        single = counted.mapInArrow(join_neighbours, single.schema)
    packed = single.mapInArrow(pack_slots, "_slot int, event_time timestamp, records binary").withWatermark("event_time", delay)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in ({k: columns[k] for k in keys} | FOUND).items())
    processor = KeyedSessions({k: columns[k] for k in keys}, longest_gap_sec)
    found = packed.groupBy("_slot").transformWithState(processor, schema, "append", "EventTime")
    return with_times(found.select(*keys, *FOUND), keys)


def with_times(found: DataFrame, keys: list[str]) -> DataFrame:
    times = [F.timestamp_micros(f"{edge}_us").alias(f"{edge}_ts") for edge in ("start", "end")]
    return found.select(*keys, *times, *list(FOUND)[2:], F.col("max_position").alias("max_position_sec"))


def open_sessions(spark: SparkSession, checkpoint_dir: str, keys: list[str]) -> DataFrame:
    """The sessions that a stream of ``sessions_by_key`` still holds open, read from its state store."""
    state = spark.read.format("statestore").option("stateVarName", "sessions").load(checkpoint_dir)
    names = {"start_us": "user_map_key.start_us", "movie_count": "cast(size(user_map_value.movies) as bigint)"}
    fields = [F.expr(names.get(name, f"user_map_value.{name}")).alias(name) for name in FOUND]
    return with_times(state.select(*[F.col(f"user_map_key.{k}") for k in keys], *fields), keys)
