"""Text helpers: empty-as-NULL, genre lists and free-text tag normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The catalogue's marker for a movie without genres.
NO_GENRES = "(no genres listed)"
# Label for a session whose movie is not in the catalogue.
UNKNOWN_GENRE = "(unknown)"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; other text is unchanged."""
    return F.when(c != "", c)


def clean_label(c: Column) -> Column:
    """Trimmed, lower-cased label; empty after trimming becomes NULL."""
    t = F.lower(F.trim(c))
    return F.when(t != "", t)


def split_genres(genres: Column) -> Column:
    """Pipe-separated genres to a list; the no-genres marker gives an empty list, NULL stays NULL."""
    return F.when(genres == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split(genres, r"\|")
    )


def genre_buckets(genre_list: Column) -> Column:
    """Distinct genres a session counts under; empty list and NULL get their own labels."""
    return (
        F.when(genre_list.isNull(), F.array(F.lit(UNKNOWN_GENRE)))
        .when(F.size(genre_list) == 0, F.array(F.lit(NO_GENRES)))
        .otherwise(F.array_distinct(genre_list))
    )


def _normalize_one(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@pandas_udf(StringType())
def normalize_tag(tags: pd.Series) -> pd.Series:
    """NFC form, trimmed, white-space runs collapsed to one space, Unicode lower case.

    Spark has no Unicode normalisation expression, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return tags.map(_normalize_one)
