"""Structured Streaming jobs that update tables as reviews arrive.

Each job turns a stream into a ``DataStreamWriter``; the caller adds a checkpoint location and a
trigger. Reviews can arrive months late and must still be counted, so no job uses a watermark. Spark
retries a micro-batch after a failure, so every job's writes are idempotent.

The functions that take ``(spark, data_dir)`` replay a landed table through a job, restarting it
between batches, and return the resulting table. They write to a new scratch directory.
"""
