"""The jobs a data team schedules: ingest, daily ETL, backfill, reports, tick."""
