"""Structured Streaming jobs that incrementally update tables and datasets as new files arrive."""
