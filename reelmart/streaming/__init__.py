"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

The jobs accept arbitrarily late data, so they use no watermarks, and their results are independent
of batch boundaries, arrival order and restarts. Each job stores its checkpoint next to its table in
``target`` and writes micro-batches idempotently.
"""
