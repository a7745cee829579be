"""Committed tables: replacing partitions, refusing bad runs, and replaying runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from reelflow.plans.delivery import parse_topic
from reelflow.plans.loads import load_catalogue, load_events
from reelflow.sinks.tables import CommittedTable, ConcurrentChange, _publish, _read_text, require_unique
from reelflow.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_replace_partitions_and_refuse_bad_runs(spark):
    root = tempfile.mkdtemp(prefix="table-")
    table = CommittedTable(spark, root, "day")
    schema = "day string, k bigint, v bigint"
    table.write(spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], schema))
    table.write(spark.createDataFrame([("b", 2, 20)], schema), replaced=["b"])
    assert _rows(table.read(), "day", "k", "v") == [("a", 1, 1), ("b", 2, 20)]
    with pytest.raises(ValueError):
        table.write(spark.createDataFrame([("a", 1, 5), ("a", 1, 6)], schema), replaced=["a"],
                    validate=require_unique(["k"]))
    assert _rows(table.read(), "day", "k", "v") == [("a", 1, 1), ("b", 2, 20)]
    table.write(spark.createDataFrame([], schema), replaced=["a"])
    assert _rows(table.read(), "day", "k", "v") == [("b", 2, 20)]


def test_writers_do_not_lose_each_others_changes(spark):
    table = CommittedTable(spark, tempfile.mkdtemp(prefix="writers-"), "day")
    schema = "day string, k bigint"
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], schema))
    base = table.live_runs()
    table.write(spark.createDataFrame([("a", 2)], schema), replaced=["a"], base=base)
    table.write(spark.createDataFrame([("b", 2)], schema), replaced=["b"], base=base)
    with pytest.raises(ConcurrentChange):
        table.write(spark.createDataFrame([("a", 3)], schema), replaced=["a"], base=base)
    assert _rows(table.read(), "day", "k") == [("a", 2), ("b", 2)]


def test_a_commit_number_is_taken_once(spark):
    path = f"{tempfile.mkdtemp(prefix='commits-')}/000000000001.json"
    assert _publish(spark, path, "{}")
    assert not _publish(spark, path, '{"a": "late"}')
    assert _read_text(spark, path) == "{}"


def test_jobs_keep_what_they_set_aside(spark, odd_dir, tmp_path):
    """Loaded, set-aside and rejected rows are all in tables, and together they are the input."""
    raw = {name: read_table(spark, odd_dir, name) for name in ("movies", "tags", "topic_records")}
    report = {r["table_name"]: r for r in load_catalogue(spark, odd_dir, str(tmp_path / "catalogue")).collect()}
    for name in ("movies", "tags"):
        aside = CommittedTable(spark, f"{tmp_path}/catalogue/set_aside/{name}").read()
        assert aside.where("reason is null").count() == 0
        assert report[name]["rows_loaded"] + aside.count() == raw[name].count()
    accepted = parse_topic(spark, odd_dir, str(tmp_path / "topic")).count()
    rejected = CommittedTable(spark, f"{tmp_path}/topic/rejected_records").read()
    assert rejected.columns == ["partition", "offset", "reason"]
    assert accepted + rejected.count() == raw["topic_records"].count()


def _counted(df):
    """``df`` and a counter of how many of its rows were computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema), seen


def test_a_chunk_load_checks_its_rows_once(spark, sf_small, tmp_path):
    raw, seen = _counted(read_table(spark, sf_small, "viewing_events"))
    load_events(spark, raw, str(tmp_path), mode="chunk")
    # Once for the rows and once for the first place of each event id.
    checked = seen.value
    assert 0 < checked <= 2 * raw.count()
    verdicts = CommittedTable(spark, f"{tmp_path}/chunk_verdicts").read()
    assert verdicts.agg(F.sum("rows")).first()[0] == read_table(spark, sf_small, "viewing_events").count()
