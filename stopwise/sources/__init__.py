"""Data I/O: input tables, text feeds, stage directories, catalog tables and upserts."""
