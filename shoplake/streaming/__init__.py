"""Structured Streaming loaders and incremental aggregates.

Sources are file streams over Parquet datasets that grow by appended files:
the landing log (one row per landed file) and bronze sales.  Sinks are
written per micro-batch with ``foreachBatch`` into folders keyed by the
batch id and overwritten on replay, so a restart from the checkpoint never
double counts.
"""
