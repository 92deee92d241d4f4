"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job returns an unstarted stream writer. Writes are idempotent, so Spark can safely replay a micro-batch after
a failure, and no job drops late-arriving rows.
"""
