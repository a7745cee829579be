"""Event-time parsing.

Client files mix two spellings of an instant: epoch seconds written as an
unsigned decimal number, and ISO 8601 text with or without an offset. Both are
parsed with native expressions so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds: digits, optionally a point and more digits.
EPOCH_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# ISO 8601 date and time: T or a space between them, optional fraction, optional Z or +hh:mm / -hh:mm.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# First second of the year 10000, in epoch seconds: valid instants lie before it.
YEAR_10000_EPOCH = 253402300800


def _text(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (integer or decimal) to an instant, NULL outside years 1970..9999."""
    return F.when(
        (seconds >= 0) & (seconds < F.lit(YEAR_10000_EPOCH)),
        F.timestamp_seconds(seconds),
    )


def parse_event_time(c: Column | str) -> Column:
    """Mixed epoch / ISO 8601 text to a UTC instant, or NULL when unusable.

    Epoch text keeps six decimals (rounded half up by the decimal cast). ISO
    text must carry a date and a time; a bare time or date, an impossible
    date, or a year outside 1..9999 gives NULL.
    """
    txt = _text(c)
    epoch = epoch_seconds_to_timestamp(txt.try_cast("decimal(38,6)"))
    iso = txt.try_cast("timestamp")
    # Only texts of the first and last years can lie outside 1..9999; others are not cast again to look.
    inside = ~(txt.startswith("000") | txt.startswith("9999")) | F.year(iso).between(1, 9999)
    return F.when(txt.rlike(EPOCH_PATTERN), epoch).when(txt.rlike(ISO_PATTERN) & inside, iso)


def event_time_reason(c: Column | str, parsed: Column) -> Column:
    """Why a time is unusable: 'empty' for NULL or blank text, 'invalid' otherwise, NULL when valid."""
    txt = _text(c)
    return (
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(txt.isNull() | (txt == ""), F.lit("empty"))
        .otherwise(F.lit("invalid"))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session time zone is pinned to UTC)."""
    return F.to_date(ts)
