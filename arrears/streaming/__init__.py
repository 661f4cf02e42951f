"""Structured Streaming maintenance of golden tables.

Each stream reads raw files as they land and applies every micro-batch with ``foreachBatch``
through the same idempotent refresh used by the batch jobs: the batch is staged under its
batch id (a replayed batch overwrites itself) and only affected keys are recomputed from
their full history. The streaming checkpoint records progress, so a restarted query resumes
after the last committed batch without losing or repeating one.

Late rows are merged, never dropped, so no watermark is used: a watermark would discard rows
that the golden rules must still take into account.
"""
