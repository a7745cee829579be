"""Catalogue CSV files (movies, links, tags, ratings) read with explicit schemas and line numbers.

External ids are read as text so leading zeros survive; epoch times stay
numbers until the loaders turn them into instants. Each row keeps its
1-based line after the header (``line_no``), so "first row wins" rules can
follow file order after any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.conform import conform

# File columns and the table columns and types they become, per catalogue file.
CATALOGUE_LAYOUTS = {
    "movies": ("movieId string, title string, genres string",
               {"movieId": ("movie_id", "bigint"), "title": ("title", "string"), "genres": ("genres", "string")}),
    "links": ("movieId string, imdbId string, tmdbId string",
              {"movieId": ("movie_id", "bigint"), "imdbId": ("imdb_id", "string"), "tmdbId": ("tmdb_id", "string")}),
    "tags": ("userId string, movieId string, tag string, timestamp string",
             {"userId": ("user_id", "bigint"), "movieId": ("movie_id", "bigint"), "tag": ("tag", "string"),
              "timestamp": ("tagged_epoch", "bigint")}),
    "ratings": ("userId string, movieId string, rating string, timestamp string",
                {"userId": ("user_id", "bigint"), "movieId": ("movie_id", "bigint"),
                 "rating": ("rating", "double"), "timestamp": ("rated_epoch", "bigint")}),
}


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = True) -> DataFrame:
    """UTF-8 CSV with a header, quotes escaped by doubling; ``.gz`` files are decompressed by suffix."""
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("multiLine", multiline).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """1-based line after the header, per file: ids rise in read order and a whole file is one task."""
    tagged = df.select("*", F.col("_metadata.file_name").alias("_file"),
                       F.monotonically_increasing_id().alias("_pos"))
    firsts = tagged.groupBy("_file").agg(F.min("_pos").alias("_first"))
    return tagged.join(F.broadcast(firsts), "_file").withColumn(
        "line_no", F.col("_pos") - F.col("_first") + 1
    ).drop("_pos", "_first", "_file")


def read_catalogue_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A catalogue file as the table the loaders take: renamed, typed, empty text as NULL.

    Movies and links carry ``line_no``, since their first row per movie wins. A tag may be empty text.
    """
    schema, mapping = CATALOGUE_LAYOUTS[kind]
    rows = conform(read_csv(spark, path, schema), mapping)
    if kind in ("movies", "links"):
        return with_line_numbers(rows)
    return rows.withColumn("tag", F.coalesce("tag", F.lit(""))) if kind == "tags" else rows
