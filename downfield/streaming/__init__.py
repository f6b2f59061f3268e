"""Restartable Structured Streaming jobs over the delivery feeds.

Every job keeps its progress in a checkpoint folder: stopping a job and
starting it again with the same folders continues where it left off.
Sinks are either Spark's exactly-once file sink or ``foreachBatch``
handlers whose writes are idempotent per batch, so a replayed batch after a
failure leaves the same result.
"""
