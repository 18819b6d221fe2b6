"""End-to-end jobs that read a directory of input tables and produce a result.

Each job takes ``(spark, data_dir, settings)``. Jobs that write also take ``output_dir``, which
defaults to a new directory under the session's checkpoint directory. Reports go to the
``hoopframe`` logger. The ``*_sql`` modules hold equivalent SQL queries that tests run in DuckDB.
"""
