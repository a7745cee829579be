"""Stored Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading goes
through ``spark.read.parquet`` so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.session import use_settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``data_dir``."""
    use_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
