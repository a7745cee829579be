"""Viewing sessions: gap-based, labelled, per user, numbered, scored and compared.

Gap-based sessions are built in two phases so that no key, however hot,
is sorted in a single task:

1. Events are grouped by key and a fixed time chunk (one hour by default) and
   merged with ``session_window``. Spark plans this as a partial aggregate,
   one shuffle on (key, chunk), a sort and a session merge, so a key that
   holds a large share of all rows is spread over as many tasks as it has
   active chunks.
2. Local sessions of one key can only join across chunk borders. A key has
   at most a few local sessions per chunk (sessions inside a chunk are more
   than one gap apart), so the second pass orders at most ``3 x active
   chunks`` rows per key — bounded by the time span, not by the data size —
   and merges neighbours whose gap is within the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800
DEFAULT_CHUNK_SECONDS = 3600

SESSION_COLUMNS = ["start_ts", "end_ts", "event_count", "completed", "max_position_sec"]


def _gap_interval(gap: int | str) -> Column | str:
    if isinstance(gap, int):
        return f"{gap} seconds"
    return F.concat(F.col(gap).cast("string"), F.lit(" seconds"))


def _gap_micros(gap: int | str) -> Column:
    return (F.lit(gap) if isinstance(gap, int) else F.col(gap)).cast("bigint") * F.lit(1_000_000)


def _is_complete() -> Column:
    return F.coalesce(F.col("event_type") == "complete", F.lit(False))


def gap_sessions(
    events: DataFrame,
    keys: list[str],
    gap: int | str = DEFAULT_GAP_SECONDS,
    *,
    time_col: str = "event_time",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    with_position: bool = True,
) -> DataFrame:
    """Group timed events into sessions per key; a gap over ``gap`` seconds opens a new one.

    ``gap`` is a number of seconds or the name of a column that is constant per
    key (a per-platform idle gap). Events exactly ``gap`` apart share a
    session. Rows with a NULL time are left out; a NULL key value is a key of
    its own. Output: the keys, start_ts, end_ts, event_count, completed, and
    with ``with_position`` max_position (decimal), max_position_sec (double)
    and max_duration_sec.
    """
    group_keys = list(keys) + ([] if isinstance(gap, int) else [gap])
    t = F.col(time_col)
    timed = events.filter(t.isNotNull()).withColumn(
        "_chunk", F.floor(F.unix_micros(t) / F.lit(chunk_seconds * 1_000_000))
    )
    local_aggs = [
        F.min(t).alias("start_ts"),
        F.max(t).alias("end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(_is_complete()).alias("completed"),
    ]
    if with_position:
        local_aggs += [
            F.max("position_sec").alias("max_position"),
            F.max("duration_sec").alias("max_duration_sec"),
        ]
    local = timed.groupBy(*group_keys, "_chunk", F.session_window(t, _gap_interval(gap))).agg(
        *local_aggs
    )

    w = Window.partitionBy(*group_keys).orderBy("start_ts", "end_ts")
    prev_end = F.lag("end_ts").over(w)
    opens = prev_end.isNull() | (
        (F.unix_micros(F.col("start_ts")) - F.unix_micros(prev_end)) > _gap_micros(gap)
    )
    numbered = local.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    final_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("event_count").alias("event_count"),
        F.bool_or("completed").alias("completed"),
    ]
    if with_position:
        final_aggs += [
            F.max("max_position").alias("max_position"),
            F.max("max_duration_sec").alias("max_duration_sec"),
        ]
    out = numbered.groupBy(*group_keys, "_session").agg(*final_aggs).drop("_session")
    if with_position:
        out = out.withColumn("max_position_sec", F.col("max_position").cast("double"))
    return out


def sessionize(events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions per (user_id, movie_id) of canonical events, closed by more than ``gap`` idle seconds."""
    return gap_sessions(events, ["user_id", "movie_id"], gap)


def _stretch(time_col: str, gap: int) -> Column:
    """Number of the stretch of ``gap`` seconds that a time lies in.

    Two events of a key in one stretch always share a session, and a session
    has an event in every stretch it touches. So events find their session by
    an equality join on the stretch.
    """
    return F.floor(F.unix_micros(time_col) / F.lit(gap * 1_000_000))


def user_sessions(events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions per user across movies, with the number of distinct movies in each."""
    sessions = gap_sessions(events, ["user_id"], gap)
    covered = sessions.withColumn("_stretch", F.explode(F.sequence(_stretch("start_ts", gap), _stretch("end_ts", gap))))
    seen = events.where("event_time is not null and movie_id is not null").select(
        F.col("user_id").alias("_user"), _stretch("event_time", gap).alias("_at"), "movie_id"
    ).distinct()
    same = covered["user_id"].eqNullSafe(seen["_user"]) & (covered["_stretch"] == seen["_at"])
    return covered.join(seen, same, "left").groupBy(*sessions.columns).agg(F.count_distinct("movie_id").alias("movie_count"))


def labelled_sessions(events: DataFrame) -> DataFrame:
    """Ground-truth sessions from the client's session labels and start/end markers.

    One partial-aggregated pass grouped by (user, movie, label): the start is
    the earliest 'session_start' marker, else the earliest event; the end is
    the latest 'session_end' marker, else the latest event.
    """
    t = F.col("event_time")
    et = F.col("event_type")
    timed = events.filter(t.isNotNull() & F.col("session_id").isNotNull())
    return timed.groupBy("user_id", "movie_id", "session_id").agg(
        F.coalesce(F.min(F.when(et == "session_start", t)), F.min(t)).alias("start_ts"),
        F.coalesce(F.max(F.when(et == "session_end", t)), F.max(t)).alias("end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(_is_complete()).alias("completed"),
        F.max("position_sec").alias("max_position"),
        F.max("duration_sec").alias("max_duration_sec"),
    )


def session_sequence(sessions: DataFrame) -> DataFrame:
    """Number each pair's sessions by start time from 1, with the pair's total.

    The window is per (user, movie); a pair has at most one session per gap
    of time, so its partition is bounded by the time span.
    """
    pair = Window.partitionBy("user_id", "movie_id")
    return sessions.select(
        "user_id",
        "movie_id",
        "start_ts",
        F.row_number().over(pair.orderBy("start_ts")).cast("int").alias("session_seq"),
        F.count(F.lit(1)).over(pair).cast("int").alias("total_sessions"),
    )


def mutual_overlap_counts(left: DataFrame, right: DataFrame, keys: list[str],
                          left_id: str, right_id: str) -> tuple[DataFrame, DataFrame]:
    """For every interval of each side, how many intervals of the other side it meets (closed intervals).

    A [s, e] meets [qs, qe] exactly when s <= qe and e >= qs, so the count is
    #(other starts <= qe) - #(other ends < qs). All starts and ends of both
    sides go on one time line per key, starts before ends at equal times, and
    four running counts answer both directions from a single sort. No pair of
    intervals is ever formed, and a long interval costs two rows. Returns
    (left counts, right counts), each with the interval's id as JSON text.
    """
    def points(df: DataFrame, side: str, id_col: str) -> DataFrame:
        ident = F.to_json(F.struct(F.col(id_col))).alias("_id")
        starts = df.select(*keys, F.col("start_ts").alias("_p"), F.lit(0).alias("_end"), ident)
        ends = df.select(*keys, F.col("end_ts").alias("_p"), F.lit(1).alias("_end"), ident)
        return starts.unionByName(ends).withColumn("_side", F.lit(side))

    line = points(left, "L", left_id).unionByName(points(right, "R", right_id))
    w = Window.partitionBy(*keys).orderBy("_p", "_end").rowsBetween(Window.unboundedPreceding, 0)

    def running(side: str, end: int):
        return F.sum(((F.col("_side") == side) & (F.col("_end") == end)).cast("long")).over(w)

    counted = line.select(
        "_side", "_end", "_id",
        running("L", 0).alias("_ls"), running("L", 1).alias("_le"),
        running("R", 0).alias("_rs"), running("R", 1).alias("_re"),
    )
    other_starts = F.when(F.col("_side") == "L", F.col("_rs")).otherwise(F.col("_ls"))
    other_ends = F.when(F.col("_side") == "L", F.col("_re")).otherwise(F.col("_le"))
    per = counted.groupBy("_side", "_id").agg(
        F.max(F.when(F.col("_end") == 1, other_starts)).alias("_starts"),
        F.max(F.when(F.col("_end") == 0, other_ends)).alias("_ends"),
    ).select("_side", "_id", (F.col("_starts") - F.col("_ends")).alias("overlaps"))
    return (
        per.filter(F.col("_side") == "L").drop("_side"),
        per.filter(F.col("_side") == "R").drop("_side"),
    )


def session_accuracy(computed: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row scoring gap-based sessions against labelled ones.

    exact: labelled sessions with a computed one of equal key, start and end;
    split: labelled sessions overlapping two or more computed ones; merged:
    computed sessions overlapping two or more labelled ones. Overlaps are
    counted on a per-(user, movie) time line, never by pairing sessions. A
    NULL movie id is a key value of its own, as in sessionizing.
    """
    keys = ["user_id", "movie_id"]
    comp = computed.filter(F.col("user_id").isNotNull()).select(
        *keys, "start_ts", "end_ts", F.struct("user_id", "movie_id", "start_ts").alias("_cid")
    )
    lab = labelled.filter(F.col("user_id").isNotNull()).select(
        *keys, "session_id", "start_ts", "end_ts",
        F.struct("user_id", "movie_id", "session_id").alias("_lid"),
    )
    c = comp.select(*[F.col(k).alias(f"_c_{k}") for k in [*keys, "start_ts", "end_ts"]])
    same = None
    for k in [*keys, "start_ts", "end_ts"]:
        term = lab[k].eqNullSafe(c[f"_c_{k}"])
        same = term if same is None else same & term
    exact = lab.join(c, same, "left_semi")
    lab_counts, comp_counts = mutual_overlap_counts(lab, comp, keys, "_lid", "_cid")
    split = lab_counts.filter("overlaps >= 2")
    merged = comp_counts.filter("overlaps >= 2")
    tagged = (
        comp.select(F.lit("computed").alias("_k"))
        .unionByName(lab.select(F.lit("labelled").alias("_k")))
        .unionByName(exact.select(F.lit("exact").alias("_k")))
        .unionByName(split.select(F.lit("split").alias("_k")))
        .unionByName(merged.select(F.lit("merged").alias("_k")))
    )
    row = tagged.agg(
        *[F.count_if(F.col("_k") == k).alias(k) for k in ("computed", "labelled", "exact", "split", "merged")]
    )
    return row.select(
        "computed", "labelled", "exact", "split", "merged",
        F.when(F.col("computed") > 0, F.col("exact") / F.col("computed")).alias("precision"),
        F.when(F.col("labelled") > 0, F.col("exact") / F.col("labelled")).alias("recall"),
    )


DIFF_KEY = ["user_id", "movie_id", "start_ts", "end_ts", "event_count"]


def session_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two session multisets; list rows missing, duplicated or unexpected, with copies.

    Both sides are counted per distinct session row (a partial aggregate), then
    full-outer joined with NULL-safe keys.
    """
    e = expected.groupBy(*DIFF_KEY).agg(F.count(F.lit(1)).alias("_e"))
    a = actual.groupBy(*DIFF_KEY).agg(F.count(F.lit(1)).alias("_a"))
    a = a.select(*[F.col(c).alias(f"_a_{c}") for c in DIFF_KEY], "_a")
    cond = None
    for c in DIFF_KEY:
        term = e[c].eqNullSafe(a[f"_a_{c}"])
        cond = term if cond is None else cond & term
    j = e.join(a, cond, "full_outer")
    ec = F.coalesce(F.col("_e"), F.lit(0))
    ac = F.coalesce(F.col("_a"), F.lit(0))
    status = (
        F.when(ac < ec, F.lit("missing"))
        .when((ac > ec) & (ec > 0), F.lit("duplicate"))
        .when(ec == 0, F.lit("unexpected"))
    )
    copies = F.when(ac < ec, ec - ac).when(ec > 0, ac - ec).otherwise(ac)
    return j.select(
        *[F.coalesce(F.col(c), F.col(f"_a_{c}")).alias(c) for c in DIFF_KEY],
        status.alias("status"),
        copies.cast("bigint").alias("copies"),
    ).filter(F.col("status").isNotNull())


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day, the greatest number of sessions open at one instant, and the earliest such instant.

    Both ends of a session belong to it. Starts and ends are added up per
    instant, then per minute; what earlier minutes leave open is carried into
    the running count of each minute, so no task orders a whole day.
    """
    day_start = F.col("day").cast("timestamp")
    pieces = sessions.select(
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day"), "start_ts", "end_ts"
    )
    opened = pieces.select("day", F.greatest("start_ts", day_start).alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes"))
    closed = pieces.where(F.to_date("end_ts") == F.col("day")).select(
        "day", F.col("end_ts").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")
    )
    instants = opened.unionByName(closed).groupBy("day", F.date_trunc("minute", "at").alias("minute"), "at").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )
    net = F.sum(F.col("opens") - F.col("closes"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("day", "minute").agg(net.alias("net")).select(
        "day", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = instants.withColumn("inside", net.over(so_far) + F.col("closes")).join(carried, ["day", "minute"])
    open_now = (F.col("carried") + F.col("inside")).alias("n")
    return counted.select("day", "at", open_now).groupBy("day").agg(
        F.max("n").alias("peak_sessions"),
        F.max_by("at", F.struct("n", -F.unix_micros("at"))).alias("peak_at"),
    )


def session_devices(sessions: DataFrame, events: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """(session_id, device): the distinct devices among each session's events; sessions without one are left out."""
    seen = events.where("event_time is not null and device is not null and user_id is not null").select(
        "user_id", "movie_id", _stretch("event_time", gap).alias("stretch"), "device"
    ).distinct()
    covered = sessions.select(
        "session_id", F.col("user_id").alias("_user"), F.col("movie_id").alias("_movie"),
        F.explode(F.sequence(_stretch("start_ts", gap), _stretch("end_ts", gap))).alias("_stretch"),
    )
    same = (
        (seen["user_id"] == covered["_user"]) & seen["movie_id"].eqNullSafe(covered["_movie"])
        & (seen["stretch"] == covered["_stretch"])
    )
    return seen.join(covered, same).select("session_id", "device").distinct()
