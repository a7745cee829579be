"""A relational database as an optional sink for the sessions table.

Rows go to a staging table with Spark's JDBC writer (parallel, batched
inserts); the database then merges staging into the target on the session
key with its own ``MERGE``, so a replayed batch changes nothing. Arrays are
joined into text because most databases' JDBC types have no array column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_SESSIONS = """
MERGE INTO {target} t USING {staging} s
ON t.user_id = s.user_id AND t.movie_id = s.movie_id AND t.start_ts = s.start_ts
WHEN MATCHED THEN UPDATE SET session_id = s.session_id, end_ts = s.end_ts, event_count = s.event_count,
  completed = s.completed, completion_rate = s.completion_rate, genre_list = s.genre_list,
  ingested_at = s.ingested_at
WHEN NOT MATCHED THEN INSERT (session_id, user_id, movie_id, start_ts, end_ts, event_count, completed,
  completion_rate, genre_list, ingested_at)
  VALUES (s.session_id, s.user_id, s.movie_id, s.start_ts, s.end_ts, s.event_count, s.completed,
  s.completion_rate, s.genre_list, s.ingested_at)
"""


def write_staging(sessions: DataFrame, url: str, staging: str, properties: dict[str, str],
                  batch_size: int = 10_000) -> None:
    """Replace the staging table with the sessions (genre lists joined with '|')."""
    rows = sessions.withColumn("genre_list", F.array_join("genre_list", "|"))
    rows.write.option("batchsize", batch_size).option("truncate", "true").jdbc(
        url, staging, mode="overwrite", properties=properties
    )


def merge_statement(target: str, staging: str) -> str:
    """The database statement that upserts staging into the target on (user_id, movie_id, start_ts)."""
    return MERGE_SESSIONS.format(target=target, staging=staging)
