"""Quality, delivery and platform jobs equal their DuckDB statements."""

from __future__ import annotations

import json

import pytest

from reelflow.plans import delivery as D
from reelflow.plans import quality as Q
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_loads_match_sql(spark, sf_mid, odd_dir):
    from reelflow.plans import loads as L

    for data_dir in (sf_mid, odd_dir):
        con = duck(data_dir)
        for job, sql in [
            (L.load_movies, L.LOAD_MOVIES_SQL),
            (L.load_links, L.LOAD_LINKS_SQL),
            (L.load_tags, L.LOAD_TAGS_SQL),
            (L.load_ratings, L.LOAD_RATINGS_SQL),
            (L.catalogue_load, L.CATALOGUE_LOAD_SQL),
        ]:
            got = job(spark, data_dir)
            assert_same_rows(rows_of_spark(got), rows_of_duck(con, sql, got.columns), job.__name__)


def test_event_loads_balance(spark, odd_dir):
    from reelflow.plans import loads as L

    report = {r["src_file"]: r for r in L.event_bulk_load(spark, odd_dir).collect()}
    con = duck(odd_dir)
    bad = dict(con.sql(f"SELECT src_file, count(*) FROM ({Q.EVENT_CONSTRAINT_CHECK_SQL}) GROUP BY 1").fetchall())
    total = dict(con.sql("SELECT src_file, count(*) FROM viewing_events GROUP BY 1").fetchall())
    for f, n in total.items():
        assert report[f]["rows_read"] == n
        assert report[f]["rows_quarantined"] == bad.get(f, 0)
        assert report[f]["rows_loaded"] + report[f]["rows_quarantined"] == n
    chunks = L.quarantine_bad_events(spark, odd_dir)
    assert_same_rows(rows_of_spark(chunks), rows_of_duck(con, Q.QUARANTINE_BAD_EVENTS_SQL, chunks.columns), "chunks")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_lost_events_are_published_once(spark, request, which):
    """The lost ids match DuckDB, and each record carries its own event and the key of its user."""
    data_dir = request.getfixturevalue(which)
    records = D.republish_lost_events(spark, data_dir).collect()
    expected = rows_of_duck(duck(data_dir), D.LOST_EVENT_IDS_SQL)
    assert_same_rows([(r["event_id"],) for r in records], expected, "lost events")
    for r in records:
        value = json.loads(r["value"])
        assert value["event_id"] == r["event_id"]
        owner = r["event_id"] if value["user_id"] is None else value["user_id"]
        assert bytes(r["key"]) == str(owner).encode()
