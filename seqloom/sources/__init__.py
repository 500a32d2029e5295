"""Data sources and sinks: tables, shard folders, runs and record files."""
