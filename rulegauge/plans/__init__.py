"""Jobs that write tables: daily loads, backfills, raw log ingestion and upserts."""
