"""Columns that are computed once, however often later steps use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns so that Spark keeps their values.

    The optimiser copies a column's expression into every later expression and filter that reads it,
    which repeats the parsing of a text dozens of times per row. It does not do so across a generator,
    here of one row per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
