"""Structured Streaming twins of the batch jobs.

Each job reads a table as a stream, keeps what must be remembered across
micro-batches in Spark's state store (the RocksDB provider keeps it on disk,
checkpointed under the job's folder), and writes every micro-batch to its own
output folder, so a batch replayed after a failure replaces its output
instead of adding to it.  Run with ``trigger(availableNow=True)`` a job
catches up on everything that arrived and stops; run again with the same
work folder it resumes after the last committed batch.  Each job's final
result equals its batch twin's.
"""
