"""Jobs: each reads the tables of a folder and returns or publishes a result.

Every job function takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<folder>/<table>.parquet``.
"""
