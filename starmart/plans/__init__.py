"""Runnable jobs.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the source
tables as ``src_<table>.parquet`` (and the landed stage as
``staged_records.parquet``).  Jobs that write tables take their folder from
``spark.checkpoint.dir`` unless a ``work_dir`` is given.
"""
