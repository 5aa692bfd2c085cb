"""chatlake: chat-bot capture analytics on Apache Spark.

The library turns captured bot API poll responses into a clean,
day-partitioned message table and reports on chat activity. Every stage is
a DataFrame transformation, so the same code runs as a batch job or inside a
Structured Streaming query:

* ``functions``  - column expressions (clocks, keys, JSON shape tests, text)
* ``sources``    - readers for the project tables, the raw zone and the catalog
* ``sinks``      - Parquet, text and CSV writers with safe overwrite semantics
* ``operators``  - DataFrame -> DataFrame building blocks (validate, explode,
                   flatten, deduplicate, conform, aggregate)
* ``plans``      - the jobs a data team schedules (ingest, ETL, reports, tick)
* ``streaming``  - the incremental forms of ingest, ETL and the reports
* ``jobs``       - one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
