"""Catalogue loads: movies, external ids, tags and ratings, checked against the loaded movies.

Every load returns its kept rows and its set-aside rows with a reason, so a
caller can write both and report counts. Foreign-key checks are semi and anti
joins against the movie ids; Spark broadcasts the id list when its size
estimate is under the broadcast threshold and falls back to a shuffle join
otherwise, so the catalogue never has to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import blank_to_null, split_genres


@dataclass
class Loaded:
    """Rows a load keeps, and rows it sets aside with a ``reason`` column."""

    kept: DataFrame
    set_aside: DataFrame


def first_by_line(df: DataFrame, key: str = "movie_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into the first per key by ``line_no`` and the later repeats."""
    w = Window.partitionBy(key).orderBy("line_no")
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return (
        ranked.filter("_rn = 1").drop("_rn"),
        ranked.filter("_rn > 1").drop("_rn"),
    )


def load_movies(movies: DataFrame) -> Loaded:
    """First row per movie id wins; genres become a list; repeats are set aside."""
    first, repeats = first_by_line(movies)
    kept = first.select(
        "movie_id", "title", "genres", split_genres(F.col("genres")).alias("genre_list")
    )
    aside = repeats.select("movie_id", "line_no", F.lit("repeated_movie_id").alias("reason"))
    return Loaded(kept, aside)


def _split_orphans(rows: DataFrame, movie_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    ids = movie_ids.select("movie_id").distinct()
    return (
        rows.join(ids, "movie_id", "left_semi"),
        rows.join(ids, "movie_id", "left_anti"),
    )


def load_links(links: DataFrame, movies: DataFrame) -> Loaded:
    """First link row per movie wins; ids stay text (empty is NULL); links to unknown movies are set aside."""
    first, repeats = first_by_line(links)
    typed = first.select(
        "movie_id",
        blank_to_null(F.col("imdb_id").cast("string")).alias("imdb_id"),
        blank_to_null(F.col("tmdb_id").cast("string")).alias("tmdb_id"),
        "line_no",
    )
    kept, orphans = _split_orphans(typed, movies)
    aside = repeats.select("movie_id", "line_no", F.lit("repeated_movie_id").alias("reason")).unionByName(
        orphans.select("movie_id", "line_no", F.lit("unknown_movie").alias("reason"))
    )
    return Loaded(kept.drop("line_no"), aside)


def load_tags(tags: DataFrame, movies: DataFrame) -> Loaded:
    """Every tag row is kept as given, with ``tagged_at``; tags on unknown movies are set aside."""
    typed = tags.select(
        "user_id", "movie_id", "tag", F.timestamp_seconds("tagged_epoch").alias("tagged_at")
    )
    kept, orphans = _split_orphans(typed, movies)
    return Loaded(kept, orphans.withColumn("reason", F.lit("unknown_movie")))


def load_ratings(ratings: DataFrame, movies: DataFrame) -> Loaded:
    """Ratings as decimal(2,1), rounded half up, with ``rated_at``; NULL ratings and unknown movies set aside."""
    typed = ratings.select(
        "user_id",
        "movie_id",
        F.round(F.col("rating").try_cast("decimal(20,6)"), 1).try_cast("decimal(2,1)").alias("rating"),
        F.timestamp_seconds("rated_epoch").alias("rated_at"),
        F.col("rating").alias("_raw_rating"),
    )
    kept, orphans = _split_orphans(typed, movies)
    null_rating = F.col("_raw_rating").isNull()
    aside = orphans.withColumn("reason", F.lit("unknown_movie")).unionByName(
        kept.filter(null_rating).withColumn("reason", F.lit("null_rating"))
    )
    return Loaded(kept.filter(~null_rating).drop("_raw_rating"), aside.drop("_raw_rating"))


def movie_catalogue(movies: DataFrame, links: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per loaded movie with its first link and that link's fetched metadata (left joins)."""
    first_link, _ = first_by_line(links)
    link = first_link.select(
        "movie_id",
        blank_to_null(F.col("imdb_id").cast("string")).alias("imdb_id"),
        blank_to_null(F.col("tmdb_id").cast("string")).alias("tmdb_id"),
    )
    meta_cols = meta.select(
        "tmdb_id", "runtime_min", "release_date", "poster_path", "overview", "popularity"
    )
    return (
        movies.select("movie_id", "title", "genre_list")
        .join(link, "movie_id", "left")
        .join(meta_cols, "tmdb_id", "left")
        .select(
            "movie_id", "title", "genre_list", "imdb_id", "tmdb_id", "runtime_min",
            "release_date", "poster_path", "overview", "popularity",
        )
    )


def movie_runtimes(links: DataFrame, meta: DataFrame) -> DataFrame:
    """runtime_min per movie, through its first link row's tmdb id (NULL when absent)."""
    return linked_runtimes(first_by_line(links)[0], meta)


def linked_runtimes(links: DataFrame, meta: DataFrame) -> DataFrame:
    """runtime_min per movie of ``links``, which hold one row per movie as in the loaded table."""
    return (
        links.select("movie_id", blank_to_null(F.col("tmdb_id").cast("string")).alias("tmdb_id"))
        .join(meta.select("tmdb_id", "runtime_min"), "tmdb_id", "left")
        .select("movie_id", "runtime_min")
    )


def orphan_movie_refs(movie_ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, movie ids that occur there but not in the catalogue, with their row counts.

    Counts are partial aggregates per table; the anti join then only sees one
    row per distinct movie id.
    """
    ids = movie_ids.select("movie_id").distinct()
    parts = []
    for name, df in tables.items():
        counts = (
            df.filter(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            counts.join(ids, "movie_id", "left_anti").select(
                F.lit(name).alias("table_name"), "movie_id", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
