"""How far a consumer of fixed capacity falls behind the topic, and how long its records wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _holding(wanted: DataFrame, counts: DataFrame, within: list[str], unit: str) -> DataFrame:
    """For each wanted ``rank`` (from 0, oldest first) the ``unit`` of time that holds it.

    ``wanted`` has a name ``at``, ``rank`` and the columns ``within``, in which ranks count anew. The
    rank that comes back counts from the start of the unit found.
    """
    units = counts.groupBy(*within, unit).agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*within).orderBy(unit)) - F.col("n")
    units = units.select(*within, unit, before.alias("rank"), F.lit(None).cast("bigint").alias("at"))
    both = units.unionByName(wanted, allowMissingColumns=True)
    so_far = Window.partitionBy(*within).orderBy("rank", F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(F.col("at").isNull(), F.col("rank")), ignorenulls=True).over(so_far)
    found = both.select(*within, F.last(unit, ignorenulls=True).over(so_far).alias(unit), (F.col("rank") - start).alias("rank"), "at")
    return found.where("at is not null")


def consumer_backlog(records: DataFrame, bucket_sec: int = 600) -> DataFrame:
    """Arrivals, records processed, records left and the longest wait per bucket of broker time.

    The consumer takes the oldest records first, per bucket at most the mean number of records of the
    buckets that have any, rounded up. Buckets follow until nothing is left; those without arrivals or
    an earlier backlog have no row. ``records`` needs a ``timestamp``; without records there is no row.

    Records are counted per moment first. The running balance then takes one row per bucket, so it
    grows with the time covered, not with the records. The oldest record left is looked for by its rank:
    first its bucket, then its second, then its moment, so that a crowded bucket is split.
    """
    width = bucket_sec * 1_000_000
    counts = records.groupBy(F.unix_micros("timestamp").alias("moment")).agg(F.count("*").alias("n"))
    counts = counts.selectExpr(f"cast(floor(moment / {width}) as bigint) as bucket", "cast(floor(moment / 1000000) as bigint) as second", "moment", "n")
    arrivals = counts.groupBy("bucket").agg(F.sum("n").alias("arrived"))
    # What is left after the last arrival takes no more buckets than there were with arrivals.
    span = arrivals.agg(
        F.expr("(sum(arrived) + count(*) - 1) div count(*)").alias("capacity"),
        F.expr("sequence(min(bucket), max(bucket) + count(*))").alias("buckets"),
    ).select("capacity", F.explode("buckets").alias("bucket"))
    in_order = Window.orderBy("bucket")
    balance = span.join(arrivals, "bucket", "left").fillna(0, ["arrived"]).select(
        "bucket", "arrived", F.sum("arrived").over(in_order).alias("total"), F.sum(F.col("arrived") - F.col("capacity")).over(in_order).alias("balance")
    )
    left = F.col("balance") - F.least(F.lit(0), F.min("balance").over(in_order))
    balance = balance.select("bucket", "arrived", "total", left.alias("backlog"))
    balance = balance.withColumn("earlier", F.lag("backlog", 1, 0).over(in_order)).where("arrived > 0 or earlier > 0")

    oldest = balance.where("backlog > 0").select(F.col("bucket").alias("at"), (F.col("total") - F.col("backlog")).alias("rank"))
    for within, unit in (([], "bucket"), (["bucket"], "second"), (["second"], "moment")):
        oldest = _holding(oldest.select("at", "rank", *within), counts, within, unit)
    wait = ((F.col("bucket") + 1) * width - F.col("moment")) / 1e6
    return balance.join(oldest.select(F.col("at").alias("bucket"), "moment"), "bucket", "left").select(
        F.timestamp_micros(F.col("bucket") * width).alias("bucket_start"),
        "arrived",
        (F.col("arrived") + F.col("earlier") - F.col("backlog")).alias("processed"),
        "backlog",
        wait.alias("oldest_wait_sec"),
    )
