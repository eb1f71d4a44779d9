"""The named jobs over the measurement tables.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame. Jobs that persist a
result write it under the session's shared folder (``spark.checkpoint.dir``)
and return the written table.
"""
