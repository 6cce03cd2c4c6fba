"""Runnable reports and jobs over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)``, reads the tables it
needs from ``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs
that write (tables, checkpoints, stream sinks) put their output under the
cluster's shared folder (``spark.checkpoint.dir``) unless told otherwise.
"""
