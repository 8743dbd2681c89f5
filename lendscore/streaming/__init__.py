"""Structured Streaming jobs: the status-message feed and arriving extract files.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off; sinks are written idempotently per micro-batch,
so a replayed batch never adds rows twice.
"""
