"""Structured Streaming versions of the batch jobs.

Each micro-batch runs an idempotent job, so it is safe to replay after a failure.
State is kept in the store's tables rather than in watermarked streaming state, so late data is never dropped.
"""
