"""Event times are parsed once, and watermarks read nothing else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelflow.functions.times import parse_event_time
from reelflow.operators.messages import parse_topic_records, topic_event_times


def test_watermarks_read_only_the_times_of_records(spark):
    # Made-up records of both versions.
    values = ['{"event_ts": 1712017923, "user_id": 1}', '{"event_timestamp": "2024-04-02T00:32:03Z", "user_id": 1}', "[]"]
    records = spark.createDataFrame([(v.encode(), dt.datetime(2024, 4, 2)) for v in values], "value binary, timestamp timestamp")
    found = topic_event_times(parse_topic_records(records))
    assert [r.n for r in found.select(F.unix_seconds("event_time").alias("n")).collect()] == [1712017923] * 2
    assert "$.user_id" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_times_at_the_ends_of_the_calendar(spark):
    texts = {"0000-06-01T00:00:00Z": False, "0001-01-01T00:00:00+01:00": False, "0001-01-01T00:00:00Z": True,
             "9999-12-31T23:30:00-01:00": False, "9999-12-31T23:30:00Z": True, "253402300800": False, "253402300799": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_time("t").isNotNull().alias("usable"))
    assert {r.t: r.usable for r in rows.collect()} == texts
