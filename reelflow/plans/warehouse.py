"""Rebuilding every table from one folder of CSV files, and correcting sessions after new metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.catalogue import linked_runtimes, movie_runtimes
from reelflow.operators.enrich import SESSIONS_TABLE_COLUMNS, enrich_sessions
from reelflow.operators.sessions import sessionize
from reelflow.plans.loads import load_catalogue_rows, load_events, load_summary_files, require_files
from reelflow.plans.refresh import run_start
from reelflow.sinks.sessions import (
    SLOT_COLUMN, read_sessions, replace_all, sessions_table, upsert,
)
from reelflow.sinks.tables import CommittedTable, replace_table, require_unique
from reelflow.sources.catalogue_files import read_catalogue_file
from reelflow.sources.csv_parts import scan_event_parts

# Catalogue files by the table that each is loaded into, in load order.
CATALOGUE_CSV = {"movies": "movies", "movie_links": "links", "tags": "tags", "ratings": "ratings"}
# Summary files by the table that each is loaded into.
SUMMARY_CSV = {"movie_segment_heatmap": "movie_segment_heatmap.csv",
               "user_movie_engagement_summary": "user_movie_engagement_summary.csv"}


def rebuild_warehouse(spark: SparkSession, folder: str, metadata: DataFrame, out_root: str,
                      skip_events: bool = False) -> DataFrame:
    """Replace every table under ``out_root`` by what the CSV files in ``folder`` hold.

    The catalogue is loaded first, then the event parts (bad rows go to ``quarantine`` with their
    reasons), then the two summaries. The sessions table is built from the loaded events and
    catalogue; ``metadata`` gives the runtimes. A missing file or a wrong event header fails the run.
    ``skip_events`` leaves the event table as an earlier run loaded it. The table ``load_report``
    says how many rows each table took. Returns the report.
    """
    require_files(spark, folder, [*(f"{name}.csv" for name in CATALOGUE_CSV.values()), *SUMMARY_CSV.values()])
    parts = None if skip_events else scan_event_parts(spark, folder)
    raw = {table: read_catalogue_file(spark, f"{folder}/{name}.csv", name) for table, name in CATALOGUE_CSV.items()}
    report = load_catalogue_rows(spark, raw, out_root).select("table_name", "rows_loaded")
    if parts is not None:
        loaded = load_events(spark, parts, out_root).agg(F.sum("rows_loaded").alias("rows_loaded"))
        report = report.unionByName(loaded.withColumn("table_name", F.lit("raw_viewing_events")))
    summaries = load_summary_files(spark, {t: f"{folder}/{name}" for t, name in SUMMARY_CSV.items()}, out_root)
    report = report.unionByName(summaries.select("table_name", "rows_loaded"))

    events = CommittedTable(spark, f"{out_root}/raw_viewing_events", "event_date").read()
    movies, links = (CommittedTable(spark, f"{out_root}/{name}").read() for name in ("movies", "movie_links"))
    sessions = enrich_sessions(sessionize(events), movies, linked_runtimes(links, metadata), run_start())
    replace_all(spark, f"{out_root}/sessions", sessions)
    stored = read_sessions(spark, f"{out_root}/sessions").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return replace_table(report.unionByName(stored.withColumn("table_name", F.lit("sessions"))),
                         f"{out_root}/load_report")


def stored_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The sessions table of a rebuilt warehouse."""
    return read_sessions(spark, f"{out_root}/sessions").select(*SESSIONS_TABLE_COLUMNS)


def sync_metadata(spark: SparkSession, arrived: DataFrame, links: DataFrame, events: DataFrame,
                  out_root: str) -> DataFrame:
    """Add newly fetched metadata to the table ``movie_meta`` and correct the stored sessions it affects.

    A session row does not hold the position that its completion rate came from, so the sessions of
    movies with new metadata are built again from their ``events``; only rates are taken over, and only
    days with a changed rate are rewritten. The metadata is stored last: a run that failed before can
    be repeated whole. Returns the changed rates, which are also kept in the table ``rate_changes``.
    """
    metadata, table = CommittedTable(spark, f"{out_root}/movie_meta"), sessions_table(spark, f"{out_root}/sessions")
    known, base = metadata.live_runs(), table.live_runs()
    merged = upsert(metadata.read(live=known), arrived, ["tmdb_id"]) if known else arrived
    runtimes = movie_runtimes(links, merged)
    affected = movie_runtimes(links, arrived.select("tmdb_id", F.lit(1).alias("runtime_min"))).where(
        "runtime_min is not null").select("movie_id")
    again = enrich_sessions(sessionize(events.join(affected, "movie_id", "left_semi")),
                            affected.withColumn("genre_list", F.lit(None).cast("array<string>")), runtimes)
    current = table.read(live=base)
    rates = current.withColumnRenamed("completion_rate", "old_completion_rate").join(
        again.select("session_id", F.col("completion_rate").alias("new_completion_rate")), "session_id")
    changes = replace_table(
        rates.where("not old_completion_rate <=> new_completion_rate").select(
            "session_id", "user_id", "movie_id", "start_ts", "old_completion_rate", "new_completion_rate", SLOT_COLUMN),
        f"{out_root}/rate_changes")

    slots = [str(row[0]) for row in changes.select(SLOT_COLUMN).distinct().collect()]
    if slots:
        new = changes.select("session_id", "new_completion_rate", F.lit(True).alias("_changed"))
        corrected = table.read(values=set(slots).__contains__, live=base).join(new, "session_id", "left").withColumn(
            "completion_rate", F.when(F.col("_changed"), F.col("new_completion_rate")).otherwise(F.col("completion_rate"))
        ).drop("new_completion_rate", "_changed")
        table.write(corrected, replaced=slots, validate=require_unique(["session_id"]), base=base)
    metadata.write(merged, validate=require_unique(["tmdb_id"]), base=known)
    return changes.drop(SLOT_COLUMN)
