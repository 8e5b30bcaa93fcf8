"""Runnable examples of every job and table build over a folder of source tables.

Each function takes ``(spark, source_dir)``, reads the raw tables below ``source_dir``, runs one
job or build with example parameters (run dates, look-back months, tenants) and returns the
result as a DataFrame. Jobs that load tables write them into a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back.
"""
