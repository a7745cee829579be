"""Arrow batches: adding columns that Python computes, and summing arrays across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelflow.session import new_run_dir

# Rows whose texts are Python objects at the same time; the batch itself stays in Arrow's buffers.
SLICE_ROWS = 256


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less its columns of these names, whatever their case."""
    gone = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in gone])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder among the shared ones and read it from there."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8, NULL as empty."""
    raw = column.cast(pa.binary())
    for at in range(0, len(raw), SLICE_ROWS):
        for text in raw.slice(at, SLICE_ROWS).to_pylist():
            yield text or b""


def add_columns(df: DataFrame, ddl: str, compute: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Append columns computed from each Arrow batch.

    ``compute`` runs once per task and returns the function from a batch to the new columns, so that
    a model is loaded once. Columns of ``df`` named like a new one are replaced.
    """
    added = StructType.fromDDL(ddl)
    df = df.select(*[quoted(c) for c in df.columns])
    kept = without(df, added.names).columns
    schema = StructType([df.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = compute()
        for batch in batches:
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + columns(batch), names=kept + added.names)

    return df.mapInArrow(run, schema)


def sum_arrays(parts: DataFrame) -> DataFrame:
    """Add up rows of (key string, counts binary), where counts holds int64 values, by key.

    Each task adds arrays as they come, so it holds one array per key. A key's rows are first
    summed in as many places as they were dealt to, and only those sums meet by key.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                sums[key] = sums[key] + values if key in sums else values.copy()
        for key, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.string()), pa.array([values.tobytes()], pa.binary())], ["key", "counts"])

    schema = "key string, counts binary"
    return parts.repartition(32).mapInArrow(add, schema).repartition("key").mapInArrow(add, schema)
