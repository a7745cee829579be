"""Topic values as clients really write them, and jobs over tables without rows."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.operators.messages import canonical_topic_events, parse_topic_records
from reelflow.plans import streams
from reelflow.sources.tables import read_table

TABLES = ["viewing_events", "topic_records", "movies", "movie_links", "movie_meta", "platform_events", "platform_specs"]


def test_white_space_and_repeated_keys_are_json(spark, sf_small):
    """Made-up values: surrounding white space and a repeated key are fine, broken text and arrays are not."""
    values = [
        '\n\t{"event_id": 5, "user_id": 1, "event_timestamp": 1710000000.5, "position_sec": NaN}\r\n',
        '{"event_id": 6, "user_id": 1, "user_id": 2, "duration_sec": 60, "session_id": "say \\"NaN\\""}',
        '{"event_ts": 1710000000, "user_id": "3", "duration_sec": 60}', "\n", "[1]", '{"event_id": 7', "NaN",
    ]
    columns = read_table(spark, sf_small, "topic_records").schema
    rows = [(b"1", v.encode(), "viewing-events", 0, i, dt.datetime(2024, 3, 9), 0) for i, v in enumerate(values)]
    parsed = parse_topic_records(spark.createDataFrame(rows, columns))
    assert [r.reason for r in parsed.orderBy("offset").collect()] == [None, None, None, "empty_value", *["not_json_object"] * 3]
    found = {r.offset: r for r in canonical_topic_events(parsed).collect()}
    assert (found[0].event_id, found[0].event_time, str(found[0].position_sec)) == (5, dt.datetime(2024, 3, 9, 16, 0, 0, 500_000), "nan")
    assert (found[1].event_id, found[1].duration_sec, found[1].session_id) == (6, 60, 'say "NaN"') and found[1].user_id in (1, 2)
    assert (found[2].version, found[2].user_id, found[2].duration_sec) == (1, 3, None)


@pytest.fixture(scope="module")
def empty_dir(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf_small, name).limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [ streams.stream_sessionize, streams.stream_platform_sessions])
def test_tables_without_rows(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.count() == 0 and len(found.columns) > 3
