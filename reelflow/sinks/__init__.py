"""Writers: partition-replacing Parquet tables, session upserts and topic records."""
