"""Parquet tables whose partitions are replaced by commits, never by deleting files.

Layout under the table root::

    <part_col>=<value>/run=<run_id>/part-*.parquet   data written by one run
    _commits/<seq>.json                               the table's state after one write

A run appends its rows under its own ``run`` folder, validates them, and only
then publishes the next commit: the whole map of live partitions, under a
number that no other writer can take too. A replaced partition without rows
is left out. Readers open the latest commit only and list only live folders,
so a failed or unvalidated run is invisible, a replayed run gives the same
table, and whole days can be swapped without touching other days. Old run
folders stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def names_in(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole under a name not taken yet; False if another writer has taken it."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, target = _fs(spark, path)
    target = fs.makeQualified(target)
    draft = hadoop.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(draft, target, sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


class ConcurrentChange(RuntimeError):
    """Partitions that a write was computed from have been replaced by another writer."""


class CommittedTable:
    """A Parquet table of one partition column with commit-based replacement.

    Rows are written sorted by ``sort_by`` within each partition, and files get a Bloom filter for its
    first column, so that looking up one value opens few row groups.
    """

    def __init__(self, spark: SparkSession, root: str, part_col: str | None = None, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_col = part_col
        self.sort_by = list(sort_by)

    def _folder(self, value: str, run: str) -> str:
        if self.part_col is None:
            return f"{self.root}/run={run}"
        return f"{self.root}/{self.part_col}={value}/run={run}"

    # -- commits -----------------------------------------------------------
    def _latest(self) -> tuple[int, dict]:
        """Number and content of the latest commit (0 before the first)."""
        folder = f"{self.root}/_commits"
        last = max((n for n in names_in(self.spark, folder) if n[:12].isdigit()), default=None)
        if last is None:
            return 0, {"partitions": {}, "schema": None, "streams": {}}
        return int(last[:12]), json.loads(_read_text(self.spark, f"{folder}/{last}"))

    def live_runs(self) -> dict[str, str]:
        """Partition value (as text) to the run holding its live rows."""
        return self._latest()[1]["partitions"]

    def applied(self, batch: tuple[str, int]) -> bool:
        """Whether the table already holds this micro-batch, given as (stream, batch id)."""
        return self._latest()[1]["streams"].get(batch[0], -1) >= batch[1]

    def _commit(self, run: str, written: list[str], schema: StructType, replaced: list[str] | None,
                base: dict[str, str] | None, batch: tuple[str, int] | None) -> None:
        changed = {*written, *(replaced or [])}
        while True:
            seq, state = self._latest()
            live, streams = state["partitions"], state["streams"]
            if batch is not None and streams.get(batch[0], -1) >= batch[1]:
                return
            if base is not None and any(live.get(v) != base.get(v) for v in changed):
                raise ConcurrentChange(f"another writer has changed {self.root} meanwhile")
            kept = {} if replaced is None else {v: r for v, r in live.items() if v not in changed}
            record = {
                "partitions": kept | dict.fromkeys(written, run), "schema": schema.jsonValue(),
                "streams": streams | ({batch[0]: batch[1]} if batch else {}),
            }
            if _publish(self.spark, f"{self.root}/_commits/{seq + 1:012d}.json", json.dumps(record, sort_keys=True)):
                return

    def read(self, schema: str | None = None, values: Callable[[str], bool] | None = None,
             live: dict[str, str] | None = None) -> DataFrame | None:
        """The live rows of the table, optionally of the partitions ``values`` accepts.

        Only the selected partitions' folders are listed and read; without any, the result is empty.
        None when nothing was ever committed. ``live`` reads the state that an earlier ``live_runs``
        returned.
        """
        state = self._latest()[1]
        live = state["partitions"] if live is None else live
        if values is not None:
            live = {v: r for v, r in live.items() if values(v)}
        if not live:
            stored = state["schema"]
            return None if stored is None else self.spark.createDataFrame([], StructType.fromJson(stored))
        paths = [self._folder(value, run) for value, run in sorted(live.items())]
        reader = self.spark.read.option("basePath", self.root)
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("run")

    # -- writes ------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        replaced: list[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        base: dict[str, str] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> str:
        """Append ``df`` as a new run, validate it, then commit it.

        ``replaced`` lists partition values (as text) whose old rows the run
        supersedes even when it writes none there; None replaces the whole
        table. A write computed from the table's own rows passes the ``base``
        (``live_runs``) it read, and raises ``ConcurrentChange`` if one of its
        partitions has been replaced since. ``batch`` (stream, batch id) is
        noted in the commit; one that the table already holds changes nothing.
        Returns the run id.
        """
        run = uuid.uuid4().hex[:16]
        parts = ["run"] if self.part_col is None else [self.part_col, "run"]
        # Let AQE size the files: rebalancing on the partition column packs each
        # partition into few files and splits an oversized one, instead of every
        # task writing a small file into every partition.
        balanced = df.hint("rebalance") if self.part_col is None else df.hint("rebalance", self.part_col)
        rows = balanced.withColumn("run", F.lit(run))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*parts, *self.sort_by)
        writer = rows.write.mode("append").partitionBy(*parts)
        if self.sort_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.sort_by[0]}", "true")
        writer.parquet(self.root)
        pattern = self._folder("*", run)
        written: list[str] = []
        if _glob_exists(self.spark, pattern):
            written_rows = self.spark.read.option("basePath", self.root).parquet(pattern).drop("run")
            if validate is not None:
                validate(written_rows)
            if self.part_col is None:
                written = [""]
            else:
                written = [
                    str(r[0])
                    for r in written_rows.select(F.col(self.part_col).cast("string")).distinct().collect()
                ]
        self._commit(run, written, df.schema, replaced, base, batch)
        return run


def _glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, jpath = _fs(spark, pattern)
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0


def require_unique(keys: list[str], not_null: list[str] | None = None) -> Callable[[DataFrame], None]:
    """A validation that fails when two rows share ``keys`` (NULL equal to NULL) or a
    ``not_null`` column (all keys unless given) is NULL."""
    required = keys if not_null is None else not_null

    def check(df: DataFrame) -> None:
        missing = " OR ".join(f"`{k}` IS NULL" for k in required) or "false"
        bad = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(F.expr(missing).cast("int")).alias("_missing"),
        ).filter("_n > 1 OR _missing = 1").limit(1).count()
        if bad:
            raise ValueError(f"refusing to commit: rows repeat or miss the key {keys}")

    return check


def replace_table(df: DataFrame, root: str, validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace the whole table at ``root`` with ``df`` and return its rows as stored."""
    table = CommittedTable(df.sparkSession, root)
    table.write(df, validate=validate)
    return table.read()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet dataset at a path that must not exist yet (no overwrite)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
