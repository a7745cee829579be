"""Paced replay of a stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.sinks.tables import replace_table
from reelflow.streaming.sources import file_topic

# A bounded replay has very many small micro-batches, so what Spark notes of each must be cheap: plain file
# system calls write the logs, and the list of files already read is seldom written anew.
MANY_BATCHES = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.fileSource.log.compactInterval": "200",
}


def paced_replay(spark: SparkSession, topic_path: str, out_dir: str, files_per_trigger: int) -> DataFrame:
    """Replay a file topic from its first file, ``files_per_trigger`` files per micro-batch (0: all at once).

    Every record is read exactly once. The table ``counts`` under ``out_dir`` gets the id and the record
    count of each non-empty micro-batch, and is returned.
    """
    # The source reads its settings while it runs, so the stream has a session of its own.
    session = spark.newSession()
    for key, value in MANY_BATCHES.items():
        session.conf.set(key, value)
    counts: dict[int, int] = {}

    def count(batch: DataFrame, batch_id: int) -> None:
        # A bounded micro-batch is counted in one task, without a shuffle.
        counts[batch_id] = (batch.coalesce(1) if files_per_trigger else batch).count()

    writer = file_topic(session, topic_path, files_per_trigger).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    writer.foreachBatch(count).trigger(availableNow=True).start().awaitTermination()
    rows = [(batch_id, n) for batch_id, n in sorted(counts.items()) if n]
    return replace_table(spark.createDataFrame(rows, "batch_id bigint, records bigint").coalesce(1), f"{out_dir}/counts")
