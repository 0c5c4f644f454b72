"""Table-level jobs.  Each ``job(spark, tables_dir, **params)`` reads the input
tables of a folder and returns a DataFrame; jobs that publish or store results
also write them under the session's working folder (``spark.checkpoint.dir``).
"""
