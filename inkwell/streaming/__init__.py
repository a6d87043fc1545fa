"""Structured Streaming versions of the incremental jobs.

Every job reads a stream of landed rows, keeps its progress in a checkpoint
folder, and writes idempotently, so it can be stopped and restarted at any
micro-batch without losing or repeating a row. ``run_available`` processes
what has arrived and stops (the ``availableNow`` trigger), which is how a
scheduled job runs them.
"""
