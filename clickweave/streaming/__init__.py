"""Structured Streaming jobs over the beacon topic and text streams.

Every job reads a stream, applies the same operators as the batch jobs and
writes idempotently: file sinks with their commit log, or ``foreachBatch``
writers that replace exactly the folders or partitions a batch owns, so a
batch replayed after a failure or restart writes the same result again.
"""
