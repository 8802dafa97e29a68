"""Jobs that write tables: stage runs, merges, backfills."""
