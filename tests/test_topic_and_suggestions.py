"""Topic values that look odd but are valid, published times, and suggestions for heavy viewers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators.messages import canonical_topic_events, encode_events, parse_topic_records
from reelflow.schemas import EVENT_COLUMNS, EVENT_TYPES


def records(spark, values):
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary").withColumn("timestamp", F.lit(dt.datetime(2024, 3, 1)))


def test_bare_tokens_and_quoted_text(spark):
    # Made-up records: a token after many spaces, and the same words inside a title.
    parsed = parse_topic_records(records(spark, ['{"value":' + " " * 20 + "NaN}", '{"movie_title":"Odd, NaN, even","value":-Infinity}', "[NaN]"]))
    got = {r.offset: (r.reason, r.title) for r in parsed.select("offset", "reason", F.variant_get("_json", "$.movie_title", "string").alias("title")).collect()}
    assert got == {0: (None, None), 1: (None, "Odd, NaN, even"), 2: ("not_json_object", None)}


def test_published_epoch_times_are_read_back(spark):
    row = dict.fromkeys(EVENT_COLUMNS) | {"event_id": 1, "user_id": 2, "movie_id": 3, "event_type": "play", "event_timestamp": "1714517338.118580", "src_file": "a.csv", "src_row": 1}
    schema = ", ".join(f"{c} {EVENT_TYPES[c]}" for c in EVENT_COLUMNS) + ", src_file string, src_row bigint"
    raw = spark.createDataFrame([tuple(row.values())], schema)
    sent = encode_events(raw).withColumn("offset", F.lit(0)).withColumn("timestamp", F.lit(dt.datetime(2024, 5, 1)))
    (event,) = canonical_topic_events(parse_topic_records(sent)).select(F.unix_micros("event_time").alias("t"), "user_id").collect()
    assert (event.t, event.user_id) == (1714517338118580, 2)
