"""Event files that arrive one after another make the same tables as all files loaded at once."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans.loads import add_event_parts, event_table, load_events, lookup_stored_events, quarantine_table
from reelflow.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


def test_new_parts_equal_a_full_load(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "viewing_events")
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    tables = lambda out: [rows_of_spark(t.read(), sorted(t.read().columns)) for t in (event_table(spark, out), quarantine_table(spark, out))]
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    load_events(spark, raw, whole)
    want = tables(whole)
    load_events(spark, raw.where(F.col("src_file") < files[-1]), parts)
    before, new = event_table(spark, parts).read().count(), raw.where(F.col("src_file") == files[-1])
    added = add_event_parts(spark, new, parts)
    for _ in range(2):
        for found, expected, name in zip(tables(parts), want, ("events", "quarantine"), strict=True):
            assert_same_rows(found, expected, name)
        assert before + added.count() == len(want[0])
        assert add_event_parts(spark, new, parts).count() == 0


def test_stored_lookup_reads_few_days(spark, sf_small, tmp_path):
    raw, start, end = read_table(spark, sf_small, "viewing_events"), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 3)
    load_events(spark, raw, str(tmp_path))
    found = lookup_stored_events(spark, str(tmp_path), 42, start, end)
    loaded = event_table(spark, str(tmp_path)).read().where((F.col("user_id") == 42) & (F.col("event_time") >= start) & (F.col("event_time") < end))
    assert_same_rows(rows_of_spark(found), rows_of_spark(loaded, found.columns), "lookup")
    assert found.count() > 0 and {f.split("event_date=")[1][:10] for f in found.inputFiles()} <= {"2024-04-01", "2024-04-02", "2024-04-03"}
    assert "EqualTo(user_id,42)" in found._jdf.queryExecution().toString()
