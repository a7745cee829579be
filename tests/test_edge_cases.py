"""Hand-built rows for the edge cases of times, sessions, rates, catalogue loads, topics and audits."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from reelflow.functions.times import parse_event_time
from reelflow.operators import audit as au
from reelflow.operators import catalogue as cat
from reelflow.operators import messages as msg
from reelflow.operators import sessions as ses

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _events(spark, rows):
    """rows: (user, movie, seconds after T0, event_type, position)."""
    data = [(u, m, T0 + dt.timedelta(seconds=s) if s is not None else None, et, pos) for u, m, s, et, pos in rows]
    df = spark.createDataFrame(
        data, "user_id bigint, movie_id bigint, event_time timestamp, event_type string, position_sec double"
    )
    return df.withColumn("position_sec", F.col("position_sec").cast("decimal(10,1)")).withColumn(
        "duration_sec", F.lit(6000)
    )


def _counts(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_event_time_rules(spark):
    cases = {
        "1000000000.123457": dt.datetime(2001, 9, 9, 1, 46, 40, 123457),
        "2020-02-03T04:05:06+09:00": dt.datetime(2020, 2, 2, 19, 5, 6),
        "20240305": dt.datetime(1970, 8, 23, 6, 18, 25),
        " 2024-03-01 10:00:00Z ": dt.datetime(2024, 3, 1, 10, 0, 0),
        "1000000000.1234565": dt.datetime(2001, 9, 9, 1, 46, 40, 123457),
    }
    invalid = ["", "junk", "nan", "inf", "12:30:00", "999999999999", "1700000000000",
               "2024-13-45T25:00:00", "2024-02-30T01:00:00+00:00", "2024-03-01", "-5"]
    rows = [(k,) for k in list(cases) + invalid] + [(None,)]
    got = {r["s"]: r["t"] for r in spark.createDataFrame(rows, "s string").select(
        "s", parse_event_time("s").alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    for text in invalid + [None]:
        assert got[text] is None, text


def test_gap_is_inclusive_and_bridges_merge(spark):
    ev = _events(spark, [
        (1, 1, 0, "play", 1.0), (1, 1, 1800, "play", 2.0),          # exactly the gap: one session
        (2, 1, 0, "play", 1.0), (2, 1, 1801, "play", 2.0),          # one second over: two sessions
        (3, 1, 0, "play", 1.0), (3, 1, 3000, "play", 2.0), (3, 1, 1500, "play", 3.0),  # bridge
    ])
    got = _counts(ses.sessionize(ev), "user_id", "event_count")
    assert got == [(1, 2), (2, 1), (2, 1), (3, 3)]


def test_sessions_cross_chunk_borders(spark):
    # Events every 20 minutes for 5 hours: one session spanning several hour chunks.
    ev = _events(spark, [(7, 1, 1200 * i, "play", float(i)) for i in range(16)])
    got = ses.gap_sessions(ev, ["user_id", "movie_id"], 1800, chunk_seconds=3600).collect()
    assert len(got) == 1 and got[0]["event_count"] == 16


def test_keys_completion_and_nulls(spark):
    ev = _events(spark, [
        (1, 10, 0, "play", 1.0), (1, 11, 60, "play", 1.0), (1, 10, 120, "complete", 5.0),
        (1, 10, 180, "play", 6.0),                                   # play after complete: same session
        (None, 12, 0, None, None), (None, 12, 30, None, None),       # NULL user is a key; NULL types
        (4, 13, None, "play", 1.0),                                  # NULL time: no session
    ])
    by_pair = {(r["user_id"], r["movie_id"]): r for r in ses.sessionize(ev).collect()}
    assert by_pair[(1, 10)]["event_count"] == 3 and by_pair[(1, 10)]["completed"] is True
    assert by_pair[(None, 12)]["completed"] is False and by_pair[(None, 12)]["max_position_sec"] is None
    assert (4, 13) not in by_pair
    users = {r["user_id"]: r for r in ses.user_sessions(ev).collect()}
    assert users[1]["event_count"] == 4 and users[1]["movie_count"] == 2


def test_catalogue_first_row_wins_and_genres(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama|Comedy", 1), (1, "A again", "Horror", 2), (2, "B", "(no genres listed)", 3),
         (3, "C", None, 4)], "movie_id bigint, title string, genres string, line_no bigint")
    loaded = {r["movie_id"]: r for r in cat.load_movies(movies).kept.collect()}
    assert loaded[1]["title"] == "A" and loaded[1]["genre_list"] == ["Drama", "Comedy"]
    assert loaded[2]["genre_list"] == [] and loaded[3]["genre_list"] is None
    links = spark.createDataFrame([(1, "0012345", "", 1), (9, "0000001", "5", 2)],
                                  "movie_id bigint, imdb_id string, tmdb_id string, line_no bigint")
    result = cat.load_links(links, cat.load_movies(movies).kept)
    kept = result.kept.collect()
    assert [(r["movie_id"], r["imdb_id"], r["tmdb_id"]) for r in kept] == [(1, "0012345", None)]
    assert [r["reason"] for r in result.set_aside.collect()] == ["unknown_movie"]


def test_topic_values_of_both_versions(spark):
    # Made-up topic records for the test.
    values = [
        json.dumps({"user_id": 1, "movie_id": 2, "session_id": "L1", "event_type": " PLAY ",
                    "event_ts": 1700000000, "position_sec": 12}),
        '{"event_id": 5, "user_id": 1, "movie_id": 2, "event_timestamp": 1712017923.641105, '
        '"event_type": "pause", "position_sec": 12.5, "value": NaN}',
        "not json", "[1, 2]", "", '{"event_id": 6',
    ]
    rows = [(v.encode(), 0, i, T0) for i, v in enumerate(values)]
    rec = spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
    parsed = msg.parse_topic_records(rec)
    events = {r["offset"]: r for r in msg.canonical_topic_events(parsed).collect()}
    assert events[0]["version"] == 1 and events[0]["event_type"] == "play"
    assert events[0]["event_time"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert events[1]["version"] == 2 and events[1]["position_sec"] == 12.5
    assert events[1]["event_time"] == dt.datetime(2024, 4, 2, 0, 32, 3, 641105)
    assert sorted(r["offset"] for r in msg.rejected_records(parsed).collect()) == [2, 3, 4, 5]


def test_audit_finds_loss_and_duplicate(spark):
    exp = spark.createDataFrame([(1, "x", T0, None, None)],
                                "experiment_id bigint, scenario string, started_at timestamp, ended_at timestamp, notes string")
    sent = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i)) for i in (1, 2, 3)],
                                 "event_id bigint, event_time timestamp")
    recv = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=10)) for i in (1, 1, 3)],
                                 "event_id bigint, received_at timestamp")
    row = au.failure_experiment_audit(exp, sent, recv).first()
    assert (row["events_sent"], row["events_received"], row["duplicate_count"], row["lost_count"]) == (3, 3, 1, 1)
    assert row["max_lag_seconds"] == 9


def test_session_diff_classifies(spark):
    cols = "user_id bigint, movie_id bigint, start_ts timestamp, end_ts timestamp, event_count bigint"
    a = (1, 1, T0, T0, 1)
    b = (None, 2, T0, T0, 2)
    c = (3, 3, T0, T0, 3)
    expected = spark.createDataFrame([a, b, b], cols)
    actual = spark.createDataFrame([a, a, b, c], cols)
    got = {(r["user_id"], r["status"], r["copies"]) for r in ses.session_diff(expected, actual).collect()}
    assert got == {(1, "duplicate", 1), (None, "missing", 1), (3, "unexpected", 1)}


def test_catalogue_csv_keeps_text_and_lines(spark, tmp_path):
    # Made-up catalogue file for the test: quoted comma, doubled quotes, Korean text, padded ids.
    (tmp_path / "links.csv").write_text('movieId,imdbId,tmdbId\n1,0012345,\n2,"0000007",99\n', encoding="utf-8")
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,"Electric, Bridge (1952)",Drama\n2,"The ""Quiet"" 다리 (2001)",(no genres listed)\n',
        encoding="utf-8")
    from reelflow.sources.catalogue_files import read_catalogue_file

    links = {r["movie_id"]: r for r in read_catalogue_file(spark, str(tmp_path / "links.csv"), "links").collect()}
    assert links[1]["imdb_id"] == "0012345" and links[1]["tmdb_id"] is None and links[2]["line_no"] == 2
    movies = {r["movie_id"]: r for r in read_catalogue_file(spark, str(tmp_path / "movies.csv"), "movies").collect()}
    assert movies[1]["title"] == "Electric, Bridge (1952)"
    assert movies[2]["title"] == 'The "Quiet" 다리 (2001)'
