"""Topic messages: parsing records of both event versions, and encoding rows to publish.

Parsing uses Spark's VARIANT type, which keeps JSON numbers exact (an epoch
written as 1712017923.641105 stays that decimal text). The bare tokens NaN
and Infinity, which the producer writes for non-finite numbers, are not JSON,
so they are quoted before parsing and read back as non-finite doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.once import with_computed
from reelflow.functions.text import clean_label
from reelflow.functions.times import epoch_seconds_to_timestamp, parse_event_time
from reelflow.operators.quality import reads_as_float, reads_as_integer
from reelflow.schemas import EVENT_COLUMNS, EVENT_TYPES, TEXT_EVENT_COLUMNS

# The next bare non-finite number token; text in quotes before it is passed over whole.
NON_FINITE_TOKEN = r'\G((?:[^"NI\-]++|-(?!Infinity)|"(?:[^"\\]++|\\.)*+")*+)(-?Infinity|NaN)'
# White space that may surround a JSON value.
JSON_SPACE = " \t\r\n"
# A number as JSON writes it.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Text that JSON cannot hold between quotes as it is.
JSON_ESCAPED = r'["\\\x00-\x1f]'

TIME_FIELDS = ["event_ts", "event_timestamp"]
# Fields that either event version may carry.
TOPIC_FIELDS = [
    *TIME_FIELDS, "event_id", "user_id", "movie_id", "session_id", "event_type", "position_sec", "duration_sec",
]
PARSED_COLUMNS = [
    "partition", "offset", "version", "event_id", "user_id", "movie_id", "session_id",
    "event_type", "event_time", "position_sec", "received_at",
]


def quote_non_finite(text: Column) -> Column:
    """JSON text with its bare NaN and Infinity tokens in quotes; other texts are passed on unread."""
    suspect = text.contains("NaN") | text.contains("Infinity")
    return F.when(suspect, F.regexp_replace(text, NON_FINITE_TOKEN, '$1"$2"')).otherwise(text)


def _field(j: Column, name: str) -> Column:
    return F.variant_get(j, f"$.{name}", "string")


def parse_topic_records(records: DataFrame) -> DataFrame:
    """Records with their parsed JSON value, version and rejection reason.

    Output keeps the record columns and adds ``_json`` (VARIANT), ``version``
    (1 when an ``event_ts`` field is present, else 2) and ``reason`` (NULL for
    accepted records, 'empty_value' or 'not_json_object' otherwise).
    """
    text = F.btrim(F.col("value").cast("string"), F.lit(JSON_SPACE))
    records = with_computed(records, {"_text": text, "_json": F.try_parse_json(quote_non_finite(text))})
    text, j = F.col("_text"), F.col("_json")
    is_object = F.startswith(text, F.lit("{")) & j.isNotNull()
    reason = (
        F.when(is_object, F.lit(None).cast("string"))
        .when(text.isNull() | (text == ""), F.lit("empty_value"))
        .otherwise(F.lit("not_json_object"))
    )
    version = F.when(F.variant_get(j, "$.event_ts", "variant").isNotNull(), F.lit(1)).otherwise(F.lit(2))
    return records.withColumns({"version": version, "reason": reason}).drop("_text")


def _timed_fields(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Accepted records with the named fields as text, ``_<name>``, and their ``event_time``."""
    texts = {f"_{name}": _field(F.col("_json"), name) for name in names}
    fields = with_computed(parsed.filter(F.col("reason").isNull()), texts)
    v1_time = epoch_seconds_to_timestamp(F.col("_event_ts").try_cast("decimal(38,6)"))
    v1_time = F.when(F.year(v1_time).between(1, 9999), v1_time)
    v2_text = F.col("_event_timestamp")
    exponent_time = epoch_seconds_to_timestamp(v2_text.try_cast("decimal(38,6)"))
    v2_time = F.when(v2_text.rlike(r"^[0-9.]+[eE][+]?[0-9]+$"), exponent_time).otherwise(parse_event_time(v2_text))
    return with_computed(fields, {"event_time": F.when(F.col("version") == 1, v1_time).otherwise(v2_time)})


def topic_event_times(parsed: DataFrame) -> DataFrame:
    """(event_time, received_at) of accepted records; their other fields are not read."""
    return _timed_fields(parsed, TIME_FIELDS).select("event_time", F.col("timestamp").alias("received_at"))


def canonical_topic_events(parsed: DataFrame) -> DataFrame:
    """Accepted records of ``parse_topic_records`` as canonical topic events.

    v1 times are integer epoch seconds; v2 times follow the mixed epoch / ISO
    rules of the event files. Fields are taken by name; text and numbers
    alike are cast, unknown fields are ignored and missing ones are NULL.
    Besides the parsed columns, ``duration_sec`` is kept for enrichment and
    ``value_text`` for deduplication of v1 records.
    """
    fields = _timed_fields(parsed, TOPIC_FIELDS)
    return fields.select(
        "partition",
        "offset",
        "version",
        F.when(F.col("version") == 2, F.col("_event_id").try_cast("bigint")).alias("event_id"),
        F.col("_user_id").try_cast("bigint").alias("user_id"),
        F.col("_movie_id").try_cast("bigint").alias("movie_id"),
        F.col("_session_id").alias("session_id"),
        clean_label(F.col("_event_type")).alias("event_type"),
        "event_time",
        F.col("_position_sec").try_cast("double").alias("position_sec"),
        F.col("timestamp").alias("received_at"),
        F.when(F.col("version") == 2, F.col("_duration_sec").try_cast("int")).alias("duration_sec"),
        F.col("value").alias("value_bytes"),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Side output of records whose value is not a JSON object."""
    return parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def _json_literal_of_text(c: Column) -> Column:
    """Producer typing of one text cell: integer, else float, else string; empty is null."""
    t = F.trim(c)
    low = F.lower(t)
    as_float = (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit("NaN"))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit("Infinity"))
        .when(low.isin("-inf", "-infinity"), F.lit("-Infinity"))
        .when(t.rlike(JSON_NUMBER), t)
        .otherwise(t.try_cast("double").cast("string"))
    )
    quoted = F.concat(F.lit('"'), c, F.lit('"'))
    as_string = F.when(c.rlike(JSON_ESCAPED), F.btrim(F.to_json(F.array(c)), F.lit("[]"))).otherwise(quoted)
    return (
        F.when(c.isNull() | (c == ""), F.lit("null"))
        .when(reads_as_integer(t), t.try_cast("bigint").cast("string"))
        .when(reads_as_float(t), as_float)
        .otherwise(as_string)
    )


def _json_literal_of_number(c: Column, kind: str) -> Column:
    if kind == "double":
        return (
            F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == float("inf"), F.lit("Infinity"))
            .when(c == float("-inf"), F.lit("-Infinity"))
            .otherwise(c.cast("string"))
        )
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_events(raw: DataFrame, partitions: int = 6) -> DataFrame:
    """Raw event rows as topic records: key, JSON value of the 16 event columns, partition.

    The key is the user id as text, or the event id when the user is
    missing; the partition is a hash of the key, so one user's records share
    a partition. Event id and lineage columns are kept and dropped on write.
    """
    # One expression for all text cells: spelled out for each, it grows too large for the JVM to compile.
    texts = F.transform(F.array(*TEXT_EVENT_COLUMNS), _json_literal_of_text)
    raw = with_computed(raw, {"_texts": texts})
    members = []
    for c in EVENT_COLUMNS:
        kind = EVENT_TYPES[c]
        lit = F.col("_texts")[TEXT_EVENT_COLUMNS.index(c)] if kind == "string" else _json_literal_of_number(F.col(c), kind)
        members.append(F.concat(F.lit(f'"{c}":'), lit))
    value = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    key = F.coalesce(F.col("user_id").cast("string"), F.col("event_id").cast("string"))
    return with_computed(raw, {"_record": value.cast("binary")}).select(
        key.cast("binary").alias("key"),
        F.col("_record").alias("value"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        "event_id",
        "src_file",
        "src_row",
    )
