"""Column lists and types of the event, session and catalogue tables."""

from __future__ import annotations

# The 16 event columns of the raw event files, in file order.
EVENT_COLUMNS = [
    "event_id", "user_id", "movie_id", "movie_title", "genre", "session_id", "event_type",
    "event_timestamp", "position_sec", "segment_index", "duration_sec", "session_seq",
    "total_sessions", "device", "tag_value", "value",
]

# Spark types of the event columns as the loader reads them.
EVENT_TYPES = {
    "event_id": "bigint", "user_id": "bigint", "movie_id": "bigint", "movie_title": "string",
    "genre": "string", "session_id": "string", "event_type": "string",
    "event_timestamp": "string", "position_sec": "double", "segment_index": "int",
    "duration_sec": "int", "session_seq": "int", "total_sessions": "int", "device": "string",
    "tag_value": "string", "value": "double",
}

# Lineage columns added at the scan: file name and 1-based row after the header.
LINEAGE_COLUMNS = ["src_file", "src_row"]

TEXT_EVENT_COLUMNS = [c for c in EVENT_COLUMNS if EVENT_TYPES[c] == "string"]

# Columns of the sessions table.
SESSION_TABLE_COLUMNS = [
    "session_id", "user_id", "movie_id", "start_ts", "end_ts", "event_count", "completed",
    "completion_rate", "genre_list", "ingested_at",
]

SESSION_KEY = ["user_id", "movie_id", "start_ts"]
