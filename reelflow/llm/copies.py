"""Exact duplicates in a stream of documents.

The stream's state has an entry per distinct text and never forgets one: its digest, the identifier of
the document that stays, where that document's content is stored, and how many came. RocksDB keeps the
state on the executors' disks, with checkpoints in the shared folder.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, utf8
from reelflow.session import new_run_dir

# Without reserving disk space ahead, which each of many small state partitions would do.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
READ = "cast(doc_id as bigint) as doc_id", "text", "struct(_metadata.file_path as file, _metadata.row_index as row) as place"


def with_digest(docs: DataFrame, body: bool = False) -> DataFrame:
    """Replace ``text`` by the SHA-256 ``digest`` of its bytes with A-Z lower-cased, and those bytes if ``body``."""

    def compute():
        def columns(batch):
            texts = [t.lower() for t in utf8(batch.column(batch.schema.get_field_index("text")))]
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            return [digests, pa.array(texts, pa.binary())] if body else [digests]

        return columns

    return add_columns(docs, "digest binary" + ", body binary" * body, compute).drop("text")


def deduplicate(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The groups of equal texts among the Parquet documents (doc_id, text) at ``path``.

    Reads what is there as a stream and ends. One row per distinct text: digest, keep (the largest
    doc_id and its place: file and row) and group_size. A NULL text counts as empty. Among rows that share
    the doc_id, the place decides; a NULL doc_id ranks last. Counts are combined before they are
    shuffled, so one text with very many copies is no burden.
    """
    folder, before = new_run_dir(spark, "copies"), {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    source = spark.readStream.schema("doc_id bigint, text string")
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    seen = with_digest(source.parquet(path).selectExpr(*READ))
    state = seen.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        writer = state.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
        writer.option("checkpointLocation", f"{folder}/checkpoint").start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest binary, keep struct<doc_id: bigint, place: struct<file: string, row: bigint>>, group_size bigint, batch int"
    changes = spark.read.schema(schema).parquet(f"{folder}/groups")
    return changes.groupBy("digest").agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("g")).select("digest", "g.*")


def check_bytes(docs: DataFrame, groups: DataFrame) -> None:
    """Compare every copy with the text that stays, byte by byte; raise ValueError if any two differ."""
    path = new_run_dir(docs.sparkSession, "copies") + "/bodies"
    with_digest(docs, body=True).join(groups.where("group_size > 1").select("digest", "keep"), "digest").write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    kept = copies.where("place = keep.place").select("digest", F.col("body").alias("kept_body"))
    if copies.join(kept, "digest").where("body <> kept_body").limit(1).count():
        raise ValueError("two different texts have the same SHA-256 digest")


def equal_documents(spark, data_dir: str) -> DataFrame:
    """For every document, the equal one that stays (the largest doc_id), and how many are equal."""
    # Written as a pattern, since a stream takes a folder or a pattern, and the table may be a single file.
    path = f"{data_dir}/documents.parque[t]"
    groups, docs = deduplicate(spark, path).checkpoint(), spark.read.parquet(path).selectExpr(*READ)
    check_bytes(docs, groups)
    kept = F.expr("place = keep.place").alias("kept")
    return with_digest(docs).join(groups, "digest").select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))
