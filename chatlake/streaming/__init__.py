"""Incremental forms of ingest, ETL, deduplication and the daily reports.

Every query here reads a file stream, keeps its progress and state in a
checkpoint location and writes through a sink that survives a restart: the
exactly-once file sink for appended rows, or an idempotent ``foreachBatch``
that rewrites a small result table for aggregates.
"""
