"""Loading jobs: the catalogue files and the raw event parts, with set-aside rows kept.

Each load replaces its table by a committed run (see ``reelflow.sinks.tables``)
and writes what it set aside, with a reason, beside it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import catalogue as cat
from reelflow.operators import quality as q
from reelflow.operators.events import CANONICAL_COLUMNS, canonical_events, lookup_events
from reelflow.plans.sql_statements import LOADED_MOVIES_SQL
from reelflow.session import new_run_dir
from reelflow.sinks.tables import CommittedTable, replace_table, require_unique
from reelflow.sources.tables import read_table

CATALOGUE_FILES = ["movies", "movie_links", "tags", "ratings"]


def require_files(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Fail unless every named file lies in ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        if not path.getFileSystem(conf).exists(path):
            raise FileNotFoundError(f"{name} is missing from {folder}")


def store_load(load: cat.Loaded, out_root: str, name: str, key: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` and its set-aside rows under ``out_root``; returns the rows as stored."""
    replace_table(load.set_aside, f"{out_root}/set_aside/{name}")
    return replace_table(load.kept, f"{out_root}/{name}", require_unique(key) if key else None)


def load_catalogue(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Load the catalogue from the tables stored in ``data_dir``; see ``load_catalogue_rows``."""
    require_files(spark, data_dir, [f"{name}.parquet" for name in CATALOGUE_FILES])
    return load_catalogue_rows(spark, {name: read_table(spark, data_dir, name) for name in CATALOGUE_FILES}, out_root)


def load_catalogue_rows(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Load movies, then links, tags and ratings against the movies just loaded.

    ``raw`` holds the rows of the files, by the names and in the order of ``CATALOGUE_FILES``.
    Each table is replaced in full; set-aside rows go to ``set_aside/<table>``
    with a reason. Movie metadata is not touched. Returns one report row per
    table: rows read, loaded and set aside.
    """
    movies = cat.load_movies(raw["movies"])
    stored = {"movies": store_load(movies, out_root, "movies", ["movie_id"])}
    links = cat.load_links(raw["movie_links"], stored["movies"])
    stored["movie_links"] = store_load(links, out_root, "movie_links", ["movie_id"])
    stored["tags"] = store_load(cat.load_tags(raw["tags"], stored["movies"]), out_root, "tags")
    stored["ratings_raw"] = store_load(cat.load_ratings(raw["ratings"], stored["movies"]), out_root, "ratings_raw")
    report = []
    for (table_name, table), source in zip(stored.items(), raw.values(), strict=True):
        rows_read, rows_loaded = source.count(), table.count()
        report.append((table_name, rows_read, rows_loaded, rows_read - rows_loaded))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_loaded bigint, rows_set_aside bigint"
    )


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of a full catalogue load into a fresh folder."""
    return load_catalogue(spark, data_dir, new_run_dir(spark, "catalogue"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table as stored: first row per id, genres as a list."""
    load = cat.load_movies(read_table(spark, data_dir, "movies"))
    return store_load(load, new_run_dir(spark, "catalogue"), "movies", ["movie_id"])


def _load_after_movies(spark: SparkSession, data_dir: str, source: str, load: Callable[[DataFrame, DataFrame], cat.Loaded],
                       name: str, key: list[str] | None = None) -> DataFrame:
    """Store the movies, then the table ``name`` checked against them."""
    loaded = load(read_table(spark, data_dir, source), load_movies(spark, data_dir))
    return store_load(loaded, new_run_dir(spark, "catalogue"), name, key)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """External ids of loaded movies, first row per movie."""
    return _load_after_movies(spark, data_dir, "movie_links", cat.load_links, "movie_links", ["movie_id"])


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags on loaded movies, with instants."""
    return _load_after_movies(spark, data_dir, "tags", cat.load_tags, "tags")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings on loaded movies as one-decimal values, with instants."""
    return _load_after_movies(spark, data_dir, "ratings", cat.load_ratings, "ratings_raw")


LOAD_MOVIES_SQL = LOADED_MOVIES_SQL

LOAD_LINKS_SQL = f"""
SELECT movie_id, nullif(imdb_id, '') AS imdb_id, nullif(tmdb_id, '') AS tmdb_id
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn FROM movie_links)
WHERE rn = 1 AND movie_id IN (SELECT movie_id FROM ({LOADED_MOVIES_SQL}))
"""

LOAD_TAGS_SQL = f"""
SELECT user_id, movie_id, tag, timezone('UTC', make_timestamp(tagged_epoch * 1000000)) AS tagged_at
FROM tags WHERE movie_id IN (SELECT movie_id FROM ({LOADED_MOVIES_SQL}))
"""

LOAD_RATINGS_SQL = f"""
SELECT user_id, movie_id, TRY_CAST(round(CAST(rating AS DECIMAL(20,6)), 1) AS DECIMAL(2,1)) AS rating,
       timezone('UTC', make_timestamp(rated_epoch * 1000000)) AS rated_at
FROM ratings WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM ({LOADED_MOVIES_SQL}))
"""

CATALOGUE_LOAD_SQL = f"""
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS rows_read,
       (SELECT count(*) FROM ({LOADED_MOVIES_SQL})) AS rows_loaded,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM ({LOADED_MOVIES_SQL})) AS rows_set_aside
UNION ALL SELECT 'movie_links', (SELECT count(*) FROM movie_links), (SELECT count(*) FROM ({LOAD_LINKS_SQL})),
       (SELECT count(*) FROM movie_links) - (SELECT count(*) FROM ({LOAD_LINKS_SQL}))
UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(*) FROM ({LOAD_TAGS_SQL})),
       (SELECT count(*) FROM tags) - (SELECT count(*) FROM ({LOAD_TAGS_SQL}))
UNION ALL SELECT 'ratings_raw', (SELECT count(*) FROM ratings), (SELECT count(*) FROM ({LOAD_RATINGS_SQL})),
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM ({LOAD_RATINGS_SQL}))
"""


def event_table(spark: SparkSession, out_root: str) -> CommittedTable:
    """The stored events, by day and sorted by user and movie within it."""
    return CommittedTable(spark, f"{out_root}/raw_viewing_events", "event_date", sort_by=["user_id", "movie_id"])


def quarantine_table(spark: SparkSession, out_root: str) -> CommittedTable:
    """The event rows that were not loaded, by the file that they came from."""
    return CommittedTable(spark, f"{out_root}/quarantine", "src_file")


def load_events(
    spark: SparkSession,
    raw: DataFrame,
    out_root: str,
    mode: str = "row",
    chunk_rows: int = q.DEFAULT_CHUNK_ROWS,
    skip_events: bool = False,
) -> DataFrame:
    """Load raw event rows into the event table, quarantining what breaks its rules.

    ``mode='row'`` quarantines only bad rows; ``mode='chunk'`` rejects every
    row of a (file, chunk_rows) chunk holding a bad row, as a transactional
    loader would. Rows are checked once and kept persisted while both the
    event table (partitioned by event date) and the quarantine table (with
    chunk and reasons) are written; in chunk mode the table ``chunk_verdicts``
    says which chunks were accepted. Returns the per-file report; with
    ``skip_events`` nothing is written and the report says what would load.
    """
    if mode not in ("row", "chunk"):
        raise ValueError(f"unknown load mode {mode!r}")
    checked = canonical_events(q.event_reasons(raw, keep_input=True), extra=["reasons"]).withColumn(
        "chunk", q.chunk_of(F.col("src_row"), chunk_rows)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if mode == "chunk":
            verdicts = q.chunk_verdicts(checked, chunk_rows)
            if not skip_events:
                verdicts = replace_table(verdicts, f"{out_root}/chunk_verdicts")
            typed = checked.join(verdicts.select("src_file", "chunk", "accepted"), ["src_file", "chunk"])
        else:
            typed = checked.withColumn("accepted", F.size("reasons") == 0)
        if not skip_events:
            event_table(spark, out_root).write(
                typed.filter("accepted").select(*CANONICAL_COLUMNS),
                validate=require_unique(["event_id"]),
            )
            quarantine_table(spark, out_root).write(
                typed.filter(~F.col("accepted")).select(*CANONICAL_COLUMNS, "chunk", "reasons")
            )
        loaded = F.col("accepted")
        report = typed.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(loaded).alias("rows_loaded"),
            F.count_if(~loaded).alias("rows_quarantined"),
        ).collect()
    finally:
        checked.unpersist()
    return spark.createDataFrame(
        [tuple(r) for r in report],
        "src_file string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint",
    )


def add_event_parts(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Add the rows of newly arrived event parts to the stored event table, and return those added.

    Rows are judged as ``load_events`` would judge them together with the stored files, which come
    first: an event id that was read before, loaded or quarantined, makes a row a duplicate. Files that
    were read before are left out. Only the days with new rows are rewritten, with their stored rows as
    they are. The quarantine is written first, so a run that fails can be repeated. The table
    ``part_report`` says what became of each new file's rows.
    """
    events, quarantine = event_table(spark, out_root), quarantine_table(spark, out_root)
    base, stored, aside = events.live_runs(), events.read(), quarantine.read()
    typed = canonical_events(q.event_reasons(raw, keep_input=True), extra=["reasons"]).withColumn("chunk", q.chunk_of(F.col("src_row")))
    if stored is not None:
        known = stored.select("event_id").where("event_id is not null")
        old = aside if aside is None else aside.join(raw.select("src_file").distinct(), "src_file", "left_anti")
        if old is not None:
            known = known.unionByName(old.select("event_id").where("event_id is not null"))
        # Spark filters the stored ids by those of the new rows before it shuffles them.
        repeated = raw.select("event_id").distinct().join(known, "event_id", "left_semi").withColumn("_known", F.lit(True))
        reasons = F.when(F.col("_known"), F.array_sort(F.array_union("reasons", F.array(F.lit("duplicate_event_id"))))).otherwise(F.col("reasons"))
        typed = typed.join(stored.select("src_file").distinct(), "src_file", "left_anti")
        typed = typed.join(repeated, "event_id", "left").withColumn("reasons", reasons).drop("_known")
    judged = replace_table(typed.select(*CANONICAL_COLUMNS, "chunk", "reasons"), f"{out_root}/new_parts")
    good, bad = judged.where(F.size("reasons") == 0), judged.where(F.size("reasons") > 0)
    quarantine.write(bad, replaced=[])
    days = [str(r[0]) for r in good.select("event_date").distinct().collect()]
    added = good.select(*CANONICAL_COLUMNS)
    if days:
        current = events.read(values=set(days).__contains__, live=base)
        merged = added if stored is None else added.unionByName(current.select(*CANONICAL_COLUMNS))
        events.write(merged, replaced=days, validate=require_unique(["event_id"]), base=base)
    report = judged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.size("reasons") == 0).alias("rows_loaded"),
        F.count_if(F.size("reasons") > 0).alias("rows_quarantined"))
    replace_table(report, f"{out_root}/part_report")
    return added


def lookup_stored_events(spark: SparkSession, out_root: str, user_id: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One user's loaded events with start <= event_time < end, from the days between them alone."""
    days = event_table(spark, out_root).read(values=lambda day: str(start.date()) <= day <= str(end.date()))
    return lookup_events(days, user_id, start, end)


def event_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file report of a row-mode load of every raw event row."""
    raw = read_table(spark, data_dir, "viewing_events")
    return load_events(spark, raw, new_run_dir(spark, "event_load"))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk verdicts of a chunk-mode load, after writing the loaded and quarantined rows."""
    raw = read_table(spark, data_dir, "viewing_events")
    out = new_run_dir(spark, "chunk_load")
    load_events(spark, raw, out, mode="chunk")
    return CommittedTable(spark, f"{out}/chunk_verdicts").read()


# Column types, NOT NULL columns and keys of the precomputed summary tables.
SUMMARY_TABLES = {
    "movie_segment_heatmap": {
        "columns": [("movie_id", "bigint"), ("movie_title", "string"), ("genre", "string"),
                    ("segment_index", "int"), ("watch_count", "bigint"), ("is_peak_segment", "boolean")],
        "not_null": ["movie_id", "segment_index", "watch_count", "is_peak_segment"],
        "key": ["movie_id", "segment_index"],
    },
    "user_movie_engagement_summary": {
        "columns": [("user_id", "bigint"), ("movie_id", "bigint"), ("movie_title", "string"),
                    ("genre", "string"), ("total_sessions", "int"), ("avg_completion", "decimal(5,4)"),
                    ("last_completion", "decimal(5,4)"), ("user_rating", "decimal(2,1)"),
                    ("completed_fully", "boolean"), ("is_rewatch", "boolean")],
        "not_null": ["user_id", "movie_id"],
        "key": ["user_id", "movie_id"],
    },
}


def load_summary_file(spark: SparkSession, path: str, table: str, out_root: str) -> tuple[int, bool]:
    """Load one summary CSV into its table by column position, all or nothing.

    The header line is skipped unchecked. Any NOT NULL, type or key violation
    leaves the table without this file's rows; otherwise the table is
    replaced by them. Returns (rows loaded, loaded).
    """
    spec = SUMMARY_TABLES[table]
    text = spark.read.schema(", ".join(f"`{c}` string" for c, _ in spec["columns"])).option(
        "header", True).option("escape", '"').option("multiLine", True).csv(path)
    typed = text.select(*[F.col(c).try_cast(t).alias(c) for c, t in spec["columns"]],
                        *[F.col(c).alias(f"_raw_{c}") for c, _ in spec["columns"]])
    bad_type = [F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c, _ in spec["columns"]]
    bad_null = [F.col(c).isNull() for c in spec["not_null"]]
    violation = bad_type[0]
    for cond in bad_type[1:] + bad_null:
        violation = violation | cond
    counts = typed.agg(F.count(F.lit(1)).alias("n"), F.count_if(violation).alias("bad")).collect()[0]
    repeated = typed.groupBy(*spec["key"]).count().filter("count > 1").limit(1).count()
    if counts["bad"] or repeated:
        return 0, False
    target = CommittedTable(spark, f"{out_root}/{table}")
    target.write(typed.select(*[c for c, _ in spec["columns"]]), validate=require_unique(spec["key"]))
    return counts["n"], True


def load_summary_files(spark: SparkSession, files: dict[str, str], out_root: str) -> DataFrame:
    """Load each summary file into its table; one report row per table."""
    report = [(table, *load_summary_file(spark, path, table, out_root)) for table, path in files.items()]
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, loaded boolean")
