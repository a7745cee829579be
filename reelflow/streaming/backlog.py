"""Working off a recorded topic into a sessions table, as the live stream would have."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelflow.operators.lateness import GAP_SEC
from reelflow.sinks.sessions import read_sessions, upsert_sessions
from reelflow.sinks.tables import require_unique
from reelflow.streaming.session_state import STORE, open_sessions, sessions_by_key
from reelflow.streaming.sessionizer import staged, start_with

SESSION_KEYS = ["user_id", "movie_id"]


def sessions_of_backlog(
    events: DataFrame, marks: DataFrame, out_root: str, keys: list[str] = SESSION_KEYS, *,
    rows_of: Callable[[DataFrame], DataFrame] = lambda sessions: sessions,
    longest_gap_sec: int = GAP_SEC, drop_behind: bool = False,
) -> DataFrame:
    """Run a stream of ``events`` to its end and return the sessions table that it wrote.

    Each micro-batch's closed sessions are staged under its id and upserted into the table ``sessions``
    under ``out_root`` as ``rows_of`` makes them; the table's commit notes the micro-batch. Offsets and open
    sessions are in ``checkpoint``. A run that failed or was stopped is continued by the next call with the
    same folder: whatever the table already holds is left out. When the topic has ended, the sessions
    still open are taken from the state store.

    Events are judged by the recorded watermarks ``marks``, so it does not matter how many minutes a
    micro-batch holds, as long as it holds whole ones in order.
    """
    spark, checkpoint, root = events.sparkSession, f"{out_root}/checkpoint", f"{out_root}/sessions"
    key = [*keys, "start_ts"]

    def store(sessions: DataFrame, batch: tuple[str, int] | None = None) -> None:
        upsert_sessions(spark, root, rows_of(sessions), key, require_unique(key, not_null=["start_ts"]), batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = staged(batch, batch_id, f"{out_root}/staging")
        if closed is not None:
            store(closed, (checkpoint, batch_id))

    sessions = sessions_by_key(events, keys, marks, longest_gap_sec=longest_gap_sec, drop_behind=drop_behind)
    writer = sessions.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    start_with(spark, writer.trigger(availableNow=True), STORE).awaitTermination()
    store(open_sessions(spark, checkpoint, keys))
    return read_sessions(spark, root)
