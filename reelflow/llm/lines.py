"""Removal of lines that many documents share, on an index that documents can enter and leave.

The index has two parts. The reference counts say exactly how many documents hold each line. In front
of them stand cuckoo filters, one set per shard of the key space, of the lines that enough documents
hold to be dropped: a filter answers "surely kept" for most lines from a few bits, and the counts
decide the rest. A line that falls below the limit when documents are deleted leaves its filter again,
so the remaining documents get it back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, utf8, without
from reelflow.session import new_run_dir
from reelflow.sinks.tables import names_in

# Filters are sent to the tasks only while they are smaller than this; beyond it the counts decide alone.
FILTER_BYTES = 64 << 20


def line_keys(text: bytes) -> list[bytes]:
    """A 16-byte key per line; empty for a line of white space alone."""
    return [xxhash.xxh3_128_digest(k) if (k := line.strip()) else b"" for line in text.lower().split(b"\n")]


class CuckooFilter:
    """Set of 16-byte keys that can delete, and that wrongly claims about one other key in 4,000.

    Each key leaves a 16-bit fingerprint in one of two buckets of four slots; 0 is an empty slot. The
    fingerprint is read from bytes that decide neither the bucket nor the shard.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, 4)

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        return cls(np.zeros(4 << max(1, int(n / 3).bit_length()), dtype=np.uint16))

    def _other(self, bucket, fingerprint):
        return bucket ^ (fingerprint * 0x5BD1E995 & (len(self.slots) - 1))

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        fingerprint = (words[:, 0] >> np.uint64(48)).astype(np.int64) | 1
        first = (words[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return fingerprint, first, self._other(first, fingerprint)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        fingerprint, first, second = self._places(keys)
        return ((self.slots[first] == fingerprint[:, None]) | (self.slots[second] == fingerprint[:, None])).any(axis=1)

    def insert(self, key: bytes) -> bool:
        """Add a key; False, and nothing has changed, if there is no room for it."""
        fingerprint, first, bucket = (int(x[0]) for x in self._places([key]))
        if not self.slots[first].all():
            bucket = first
        moved = []
        for turn in range(200):
            free = np.flatnonzero(self.slots[bucket] == 0)
            slot = int(free[0]) if len(free) else turn % 4
            old, self.slots[bucket, slot] = int(self.slots[bucket, slot]), fingerprint
            if not old:
                return True
            moved.append((bucket, slot, old))
            bucket, fingerprint = self._other(bucket, old), old
        for bucket, slot, old in reversed(moved):
            self.slots[bucket, slot] = old
        return False

    def delete(self, key: bytes) -> bool:
        """Remove a key that was inserted; False if it is not here."""
        fingerprint, *buckets = (int(x[0]) for x in self._places([key]))
        for bucket in buckets:
            if len(at := np.flatnonzero(self.slots[bucket] == fingerprint)):
                self.slots[bucket, at[0]] = 0
                return True
        return False


def update_filters(filters: list[CuckooFilter], entering: list[bytes], leaving: list[bytes]) -> list[CuckooFilter]:
    """Change a shard's filters in place; keys that find no room open a further filter.

    Keys should leave a single filter only: of several, another one may hold an equal fingerprint.
    """
    for key in leaving:
        any(f.delete(key) for f in filters)
    while entering := [k for k in entering if not any(f.insert(k) for f in filters[-1:])]:
        filters.append(CuckooFilter.for_keys(2 * len(entering)))
    return filters


class LineIndex:
    """Reference counts and filters in a folder; each change adds a version and removes nothing.

    An index opened on a folder that has versions goes on from the latest complete one, and must be
    opened with the ``limit`` and ``shards`` that it was made with. What an interrupted change left is
    passed over. One change at a time may run on a folder.

    A line held by at least ``limit`` documents is dropped. ``shards`` (at most 65,536) should grow
    with the corpus, since one task updates the filters of a shard.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int = 10, shards: int = 256):
        self.spark, self.folder, self.limit, self.shards = spark, folder.rstrip("/"), limit, shards
        found = [name.split("-") for name in names_in(spark, self.folder)]
        self.last = max((int(at) for _, at in found), default=0)
        # The filters are written last.
        complete = (int(at) for part, at in found if part == "filters" and "_SUCCESS" in names_in(spark, f"{self.folder}/filters-{at}"))
        self.version = max(complete, default=0)

    def counts(self) -> DataFrame:
        """(key, refs): how many of the indexed documents hold each line."""
        if not self.version:
            return self.spark.createDataFrame([], "key binary, refs bigint")
        return self.spark.read.parquet(f"{self.folder}/refs-{self.version}").where("refs > 0").select("key", "refs")

    def filters(self) -> DataFrame:
        """(shard, slots): the filters of lines to drop."""
        if not self.version:
            return self.spark.createDataFrame([], "shard int, slots binary")
        return self.spark.read.parquet(f"{self.folder}/filters-{self.version}")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Count the lines of ``docs`` (text), once per document."""
        return self._change(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Take out documents that were inserted with the same text."""
        return self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> LineIndex:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [k for text in utf8(batch.column(0)) for k in set(line_keys(text)) if k]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["key"])

        delta = docs.select("text").mapInArrow(keys, "key binary").groupBy("key").agg((sign * F.count("*")).alias("delta"))
        refs = delta.select("key", F.lit(0).cast("bigint").alias("was"), F.col("delta").alias("refs"))
        if self.version:
            was, by = F.coalesce("refs", F.lit(0)), F.coalesce("delta", F.lit(0))
            refs = self.counts().join(delta, "key", "full").select("key", was.alias("was"), (was + by).alias("refs"))
        at = self.last = self.last + 1
        refs.write.parquet(f"{self.folder}/refs-{at}")
        crossing = self.spark.read.parquet(f"{self.folder}/refs-{at}").where((F.col("refs") >= self.limit) != (F.col("was") >= self.limit))
        shard = F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("int") % self.shards
        crossing = crossing.select(shard.alias("shard"), "key", (F.col("refs") >= self.limit).alias("enters"))
        filters = self.filters()
        if sign < 0:
            # Shards with several filters that keys leave are built anew from the counts.
            several = filters.groupBy("shard").count().where("count > 1").join(crossing.where("not enters"), "shard", "left_semi").select("shard")
            held = self.spark.read.parquet(f"{self.folder}/refs-{at}").where(F.col("refs") >= self.limit)
            held = held.select(shard.alias("shard"), "key", F.lit(True).alias("enters")).join(several, "shard", "left_semi")
            filters, crossing = filters.join(several, "shard", "left_anti"), crossing.join(several, "shard", "left_anti").union(held)

        def update(old: pa.Table, new: pa.Table) -> pa.Table:
            filters = [CuckooFilter(np.frombuffer(s, dtype=np.uint16).copy()) for s in old["slots"].to_pylist()]
            keys = defaultdict(list)
            for key, enters in zip(new["key"].to_pylist(), new["enters"].to_pylist(), strict=True):
                keys[enters].append(key)
            filters = update_filters(filters, keys[True], keys[False])
            shard = (old["shard"].to_pylist() + new["shard"].to_pylist())[0]
            slots = [f.slots.tobytes() for f in filters]
            return pa.table({"shard": pa.array([shard] * len(slots), pa.int32()), "slots": pa.array(slots, pa.binary())})

        new = filters.groupBy("shard").cogroup(crossing.groupBy("shard")).applyInArrow(update, "shard int, slots binary")
        new.write.parquet(f"{self.folder}/filters-{at}")
        self.version = at
        return self

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """(doc_id, key): the distinct lines of each document that may have to be dropped."""
        size = self.filters().agg(F.sum(F.length("slots"))).first()[0] or 0
        rows = self.filters().collect() if size <= FILTER_BYTES else None
        sent, shards = self.spark.sparkContext.broadcast(rows and [(r.shard, bytes(r.slots)) for r in rows]), self.shards

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = defaultdict(list)
            for shard, slots in sent.value or []:
                filters[shard].append(CuckooFilter(np.frombuffer(slots, dtype=np.uint16)))
            for batch in batches:
                by_shard = defaultdict(list)
                for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                    for key in set(line_keys(text)):
                        if key and (sent.value is None or (shard := int.from_bytes(key[:2]) % shards) in filters):
                            by_shard[shard if sent.value else None].append((doc_id, key))
                for shard, pairs in by_shard.items():
                    keys = [k for _, k in pairs]
                    held = np.any([f.contains(keys) for f in filters[shard]], axis=0) if sent.value else np.ones(len(keys), bool)
                    found = [p for p, h in zip(pairs, held, strict=True) if h]
                    yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()), pa.array([k for _, k in found], pa.binary())], ["id", "key"])

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "id bigint, key binary")

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text, any others) without the lines to drop; adds ``n_lines`` and ``n_dropped``.

        Lines are compared without white space at their ends and with A-Z lower-cased; lines of white
        space alone always stay. A NULL text counts as one empty line. Rows that share a doc_id are
        each cleaned on their own text.
        """
        common = self._candidates(docs).join(self.counts().where(F.col("refs") >= self.limit), "key")
        common = common.groupBy("id").agg(F.collect_set("key").alias("_common"))
        docs = without(docs, ["n_lines", "n_dropped", "_common", "id"])
        joined = docs.join(common, docs["doc_id"].cast("bigint").eqNullSafe(common["id"]), "left").drop("id")

        def compute():
            def columns(batch):
                texts, n_lines, n_dropped = [], [], []
                common = batch.column(batch.schema.get_field_index("_common")).to_pylist()
                for text, gone in zip(utf8(batch.column(batch.schema.get_field_index("text"))), common, strict=True):
                    lines = kept = text.split(b"\n")
                    if gone:
                        gone = set(gone)
                        kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in gone]
                    texts.append(b"\n".join(kept))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]

            return columns

        return add_columns(joined, "text string, n_lines bigint, n_dropped bigint", compute).drop("_common")


def drop_common_lines(docs: DataFrame, limit: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``limit`` of them hold; adds ``n_lines`` and ``n_dropped``."""
    spark = docs.sparkSession
    return LineIndex(spark, new_run_dir(spark, "lines"), limit).insert(docs).drop_lines(docs)


def drop_lines_of_documents(spark, data_dir: str) -> DataFrame:
    """Drop from all documents the lines that ten or more of them hold; each kept text as its SHA-256."""
    cleaned = drop_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
