"""Rebuilding the warehouse from CSV files, new metadata, and sessions split by late events."""

from __future__ import annotations

import csv
import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from reelflow.operators.lateness import recorded_watermarks, split_sessions
from reelflow.plans.loads import SUMMARY_TABLES
from reelflow.plans.loads import quarantine_table
from reelflow.plans.warehouse import CATALOGUE_CSV, SUMMARY_CSV, rebuild_warehouse, stored_sessions, sync_metadata
from reelflow.schemas import EVENT_COLUMNS
from reelflow.sinks.tables import CommittedTable, replace_table

START = 1_709_294_400  # 2024-03-01 12:00 UTC
META = "tmdb_id string, runtime_min int"


def _write(path, rows):
    with (gzip.open if path.suffix == ".gz" else open)(path, "wt", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows(rows)


def _event(event_id, user, movie, at, title="Odd, \"quoted\"\ntitle é", kind="play", position=600.0):
    return [event_id, user, movie, title, "Drama", "s1", kind, f"{at}.000000", position, 2, 1200, 1, 1, "tv", "", ""]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "files"
    path.mkdir()
    _write(path / "movies.csv", [["movieId", "title", "genres"], [7, 'A, "B"\nC', "Drama|War"], [7, "Again", "War"],
                                 [8, "Eight", "(no genres listed)"]])
    _write(path / "links.csv", [["movieId", "imdbId", "tmdbId"], [7, "0000007", "70"], [8, "0000008", ""], [9, "0000009", "90"]])
    _write(path / "tags.csv", [["userId", "movieId", "tag", "timestamp"], [1, 7, "", START], [1, 99, "lost", START]])
    _write(path / "ratings.csv", [["userId", "movieId", "rating", "timestamp"], [1, 7, 4.5, START], [1, 8, "", START]])
    _write(path / "viewing_events_part1.csv", [EVENT_COLUMNS, _event(1, 1, 7, START), _event(2, 1, 7, START + 60, position=900.0),
                                               _event(3, 1, 7, START + 4000)])
    _write(path / "viewing_events_part2.csv.gz", [EVENT_COLUMNS, _event(4, 2, 8, START), _event("", 2, 8, START + 10)])
    for table, name in SUMMARY_CSV.items():
        values = {"bigint": 1, "int": 1, "string": "x", "boolean": "true"}
        columns = SUMMARY_TABLES[table]["columns"]
        _write(path / name, [[c for c, _ in columns], [values.get(kind, "0.5") for _, kind in columns]])
    return path


def _stored(spark, out):
    return sorted((r.user_id, r.movie_id, int(r.start_ts.replace(tzinfo=dt.timezone.utc).timestamp()) - START, r.event_count,
                   str(r.completion_rate), r.genre_list) for r in stored_sessions(spark, out).collect())


def test_rebuild_from_csv_files(spark, folder, tmp_path):
    out, meta = str(tmp_path / "tables"), spark.createDataFrame([("70", 30)], META)
    wanted = [(1, 7, 0, 2, "0.500", ["Drama", "War"]), (1, 7, 4000, 1, "0.333", ["Drama", "War"])]
    for _ in range(2):
        report = {r.table_name: r.rows_loaded for r in rebuild_warehouse(spark, str(folder), meta, out).collect()}
        assert report == {"movies": 2, "movie_links": 2, "tags": 1, "ratings_raw": 1, "raw_viewing_events": 4,
                          "movie_segment_heatmap": 1, "user_movie_engagement_summary": 1, "sessions": 3}
        rows = _stored(spark, out)
        assert rows[:2] == wanted and rows[2][:5] == (2, 8, 0, 1, "0.500")
    assert quarantine_table(spark, out).read().count() == 1
    assert CommittedTable(spark, f"{out}/tags").read().first().tag == ""
    assert {r.title for r in CommittedTable(spark, f"{out}/movies").read().collect()} == {'A, "B"\nC', "Eight"}


@pytest.mark.parametrize("name", [f"{n}.csv" for n in CATALOGUE_CSV.values()] + list(SUMMARY_CSV.values()))
def test_rebuild_needs_every_file(spark, folder, tmp_path, name):
    (folder / name).rename(folder / f"old-{name}")
    with pytest.raises(FileNotFoundError):
        rebuild_warehouse(spark, str(folder), spark.createDataFrame([], META), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_rebuild_refuses_a_wrong_event_header(spark, folder, tmp_path):
    _write(folder / "viewing_events_part3.csv", [EVENT_COLUMNS[::-1], _event(5, 1, 7, START)])
    with pytest.raises(ValueError):
        rebuild_warehouse(spark, str(folder), spark.createDataFrame([], META), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_new_metadata_corrects_stored_rates_once(spark, folder, tmp_path):
    out = str(tmp_path / "tables")
    rebuild_warehouse(spark, str(folder), spark.createDataFrame([("90", 10)], META), out)
    assert [row[4] for row in _stored(spark, out)] == ["0.750", "0.500", "0.500"]
    replace_table(spark.createDataFrame([("90", 10)], META), f"{out}/movie_meta")
    links = spark.createDataFrame([(7, "70", 1), (8, None, 2)], "movie_id bigint, tmdb_id string, line_no bigint")
    events = CommittedTable(spark, f"{out}/raw_viewing_events", "event_date").read()
    arrived = spark.createDataFrame([("70", 30)], META)
    changes = sync_metadata(spark, arrived, links, events, out).collect()
    assert sorted((str(r.old_completion_rate), str(r.new_completion_rate)) for r in changes) == [("0.500", "0.333"), ("0.750", "0.500")]
    assert [row[4] for row in _stored(spark, out)] == ["0.500", "0.333", "0.500"]
    assert sorted(r.tmdb_id for r in CommittedTable(spark, f"{out}/movie_meta").read().collect()) == ["70", "90"]
    assert sync_metadata(spark, arrived, links, events, out).count() == 0


def test_sessions_split_by_late_events(spark):
    """A session closes before the event that bridges it to the next arrives; a NULL movie is a key like any other."""
    rows = [(1, None, 0, 0), (1, None, 3000, 2), (2, 5, 2600, 1), (1, None, 1500, 2), (2, 5, 2700, 3)]
    records = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, sec bigint, batch bigint").withColumn(
        "event_time", F.timestamp_seconds(F.col("sec") + START)).withColumn("received_at", F.timestamp_seconds(60 * F.col("batch")))
    pieces = spark.createDataFrame([(1, None, 0), (1, None, 1500), (2, 5, 2600)], "user_id bigint, movie_id bigint, sec bigint").withColumn(
        "start_ts", F.timestamp_seconds(F.col("sec") + START))
    got = {r.user_id: (r.pieces, r.late_us) for r in split_sessions(records.drop("batch"), pieces, recorded_watermarks(records)).collect()}
    assert got == {1: (2, 1_100_000_000), 2: (1, 300_000_000)}
