"""Approximate aggregates with bounded error: distinct viewers, quantiles, top movies.

Distinct counts use HLL sketches (``hll_sketch_agg``): compact, exact while a
group is small, and mergeable, so daily sketches can be stored and unioned
into any longer period. Quantiles use Greenwald-Khanna summaries
(``percentile_approx``). All are partial aggregates: one small shuffle
however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import genre_buckets

# log2 of the HLL sketch size: 2^14 buckets give a relative error near 0.8%.
SKETCH_LG_K = 14
# A ranking compares many groups, so each estimate is held to about 0.2%.
RANKING_LG_K = 18
# Quantile sketch accuracy: rank error is about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def _viewer_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct count of ``col`` in a group, from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def daily_viewer_sketches(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HLL sketch of the viewers of each UTC day, to store and union later."""
    return _viewer_events(events).groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("viewers_sketch")
    )


def approx_daily_viewers(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day."""
    return daily_viewer_sketches(events, lg_k).select(
        "day", F.hll_sketch_estimate("viewers_sketch").cast("double").alias("viewers_est")
    )


def approx_completion_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact session count and estimated median and 90th percentile of completion per genre."""
    rated = enriched.filter(F.col("completion_rate").isNotNull()).select(
        F.explode(genre_buckets(F.col("genre_list"))).alias("genre"),
        F.col("completion_rate").cast("double").alias("rate"),
    )
    q = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    return rated.groupBy("genre").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "genre", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_movies(events: DataFrame, k: int = 10, lg_k: int = RANKING_LG_K) -> DataFrame:
    """The k movies with the most estimated distinct viewers (a top-k report)."""
    est = _viewer_events(events).groupBy("movie_id").agg(distinct_estimate("user_id", lg_k).alias("viewers_est"))
    return est.orderBy(F.desc("viewers_est"), "movie_id").limit(k)


def weekly_viewers_from_sketches(daily: DataFrame) -> DataFrame:
    """Estimated distinct viewers per ISO week (starting Monday), by unioning stored daily sketches.

    Only one sketch per day is read, so a week's audience is estimated
    without going back to the events.
    """
    week = F.date_trunc("week", F.col("day")).cast("date")
    return daily.groupBy(week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("viewers_sketch")).cast("double").alias("viewers_est"),
        F.count(F.lit(1)).alias("days"),
    )
