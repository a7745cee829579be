"""Document lengths in flat token files that have no index.

A file is a run of token ids of fixed width, in which a reserved id ends each document. Files are read
in blocks by separate tasks. A block sees where documents end, but not where its first one began; the
last end before it, carried from block to block, supplies that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import shared_dir

BLOCK_TOKENS = 1 << 24


def open_path(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, start, n_tokens, ended) of each document in ``files`` (path, length in bytes).

    Ids are little-endian and ``width`` bytes wide. ``start`` counts tokens from the file's beginning;
    ``n_tokens`` leaves out the separator. Tokens after a file's last separator are a document with
    ``ended`` false. Two separators in a row enclose an empty document; an empty or NULL file has none.
    A file listed twice is read once. The files must be readable from every executor.
    """
    shared_dir(files.sparkSession)
    kind = np.dtype(f"<u{width}")
    size = F.col("length").cast("bigint") / width
    blocks = files.where("path is not null and length > 0").groupBy("path").agg(F.max("length").alias("length"))
    blocks = blocks.select("path", F.floor(size).alias("size"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((size - 1) / block_tokens).cast("bigint"))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = block * block_tokens
                system, name = open_path(path)
                with system.open_input_file(name) as file:
                    raw = file.read_at(min(block_tokens, size - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(raw, dtype=kind) == separator) + first
                columns = [pa.array([path]), pa.array([size]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["path", "size", "block", "ends"])

    found = blocks.repartition("path", "block").mapInArrow(scan, "path string, size bigint, block bigint, ends array<bigint>").checkpoint()
    so_far = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = found.select("path", "size", "block", F.array_max("ends").alias("last"))
    before = last.withColumn("before", F.coalesce(F.max("last").over(so_far), F.lit(-1)))
    ends = found.join(before.select("path", "block", "before"), ["path", "block"]).select("path", F.posexplode("ends").alias("i", "end"), "ends", "before")
    start = F.when(F.col("i") == 0, F.col("before")).otherwise(F.expr("ends[i - 1]")) + 1
    ended = ends.select("path", start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"))
    open_end = last.groupBy("path").agg(F.max("size").alias("size"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    return ended.union(open_end.where("start < size").select("path", "start", F.expr("size - start"), F.lit(False)))
