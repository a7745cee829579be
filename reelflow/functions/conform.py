"""Renaming, selecting and typing columns into a table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Select ``mapping``'s source columns as (name, type): empty text becomes NULL, casts never fail.

    A value that does not cast becomes NULL; callers that must reject such
    rows compare the typed column with its source (see the constraint checks).
    """
    cols = []
    for source, (name, kind) in mapping.items():
        c = F.col(source)
        if dict(df.dtypes).get(source) == "string":
            c = F.when(c != "", c)
        cols.append((c if kind == "string" else c.try_cast(kind)).alias(name))
    return df.select(*cols)
