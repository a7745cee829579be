"""Published records hold every event row, in order per key; the pace and the counts are kept."""

from __future__ import annotations

import json
import time
from collections import defaultdict

from pyspark.sql import functions as F

from reelflow.operators.messages import encode_events
from reelflow.plans.delivery import publish_events
from reelflow.schemas import EVENT_COLUMNS, EVENT_TYPES
from reelflow.sources.tables import read_table


def cell(value, kind: str):
    """What a cell of the event files is in JSON: text that reads as a number becomes one."""
    if value is None or value == "":
        return None
    if kind != "string":
        return repr(float(value))
    for read in (int, float):
        try:
            return repr(float(read(value)))
        except ValueError:
            continue
    return value


def test_every_row_is_published_in_order(spark, sf_small):
    rows = read_table(spark, sf_small, "viewing_events").orderBy("src_file", "src_row").collect()
    want, found = defaultdict(list), defaultdict(list)
    for r in rows:
        want[str(r.event_id if r.user_id is None else r.user_id)].append([cell(r[c], EVENT_TYPES[c]) for c in EVENT_COLUMNS])
    partitions = defaultdict(set)
    for r in publish_events(spark, sf_small).collect():
        value = json.loads(r.value.decode())
        assert list(value) == EVENT_COLUMNS
        found[r.key.decode()].append([v if v is None or isinstance(v, str) else repr(float(v)) for v in value.values()])
        partitions[r.key].add(r.partition)
    assert found == want and {len(p) for p in partitions.values()} == {1}


def test_text_survives_encoding(spark):
    # Made-up titles with every kind of character that JSON must escape, and brackets at the ends.
    titles = ['[a]', '["b"]', 'c\\d', 'e\nf\tg', '\x01h', ']"[', 'plain, é 은빛']
    rows = [(i, title) for i, title in enumerate(titles)]
    raw = spark.createDataFrame(rows, "event_id bigint, movie_title string").select(
        *[F.col(c) if c in ("event_id", "movie_title") else F.lit(None).cast(EVENT_TYPES[c]).alias(c) for c in EVENT_COLUMNS],
        F.lit("f").alias("src_file"), F.col("event_id").alias("src_row"))
    assert {r.event_id: json.loads(r.value)["movie_title"] for r in encode_events(raw).collect()} == dict(rows)
