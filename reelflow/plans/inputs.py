"""Shared inputs of the jobs: canonical events, the loaded catalogue and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators.catalogue import load_movies, movie_runtimes
from reelflow.operators.enrich import enrich_sessions
from reelflow.operators.events import canonical_events
from reelflow.operators.sessions import labelled_sessions, sessionize
from reelflow.sources.tables import read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewing_events")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_events(raw_events(spark, data_dir))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movies(read_table(spark, data_dir, "movies")).kept


def runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_runtimes(
        read_table(spark, data_dir, "movie_links"), read_table(spark, data_dir, "movie_meta")
    )


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(events(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_sessions(events(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, ingested_at=None, source: DataFrame | None = None) -> DataFrame:
    base = sessions(spark, data_dir) if source is None else sessionize(source)
    return enrich_sessions(base, movies(spark, data_dir), runtimes(spark, data_dir), ingested_at)
