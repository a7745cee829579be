"""A consumer's backlog and where viewers stop, against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.operators.backlog import consumer_backlog
from reelflow.plans import analytics, delivery
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (delivery.consumer_backlog, delivery.CONSUMER_BACKLOG_SQL),
    (analytics.movie_drop_off, analytics.MOVIE_DROP_OFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=["consumer_backlog", "movie_drop_off"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(data_dir), sql, got.columns), job.__name__)


def test_backlog_drains_through_a_gap_and_after_the_last_arrival(spark):
    start = dt.datetime(2024, 3, 1)
    # Made-up arrivals: five in the first ten minutes, none in the next, one, then four at one moment.
    seconds = [0, 1, 1, 2, 599.5, 1200, 1800, 1800, 1800, 1800]
    records = spark.createDataFrame([(start + dt.timedelta(seconds=s),) for s in seconds], "timestamp timestamp")
    rows = [tuple(r)[1:] for r in consumer_backlog(records).orderBy("bucket_start").collect()]
    # Ten records in three buckets: four are processed per bucket.
    assert rows == [(5, 4, 1, 0.5), (0, 1, 0, None), (1, 1, 0, None), (4, 4, 0, None)]
    rows = [tuple(r)[1:] for r in consumer_backlog(records.where("timestamp >= '2024-03-01 00:20:00'")).orderBy("bucket_start").collect()]
    assert rows == [(1, 1, 0, None), (4, 3, 1, 600.0), (0, 1, 0, None)]
    assert consumer_backlog(records.limit(0)).count() == 0
