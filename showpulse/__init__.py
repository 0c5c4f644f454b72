"""showpulse: content-popularity analytics on Apache Spark.

From a playback log, a show catalogue and a list of internal addresses the
library ranks shows by distinct viewing devices, with view sessions and minutes
watched, for any period and market.  It publishes rankings to a key-value result
store kept as a Parquet table, backfills many periods and markets in one pass,
keeps weekly and hourly rankings current with Structured Streaming, and answers
tables of recommendation requests from the store.

Layout:

* ``functions``  column expressions (periods, result keys, JSON payloads, globs)
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, metrics)
* ``sources``    readers and writers (Parquet tables, raw log files, JDBC, SQL)
* ``plans``      table-level jobs: ``job(spark, tables_dir, **params) -> DataFrame``
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
