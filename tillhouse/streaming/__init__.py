"""Structured Streaming jobs for the warehouse loads and aggregates.

Each function starts and returns a query that keeps a warehouse table up to date. Checkpoints are
stored in the warehouse, so a restarted query resumes where it stopped. Micro-batch writes are
idempotent, giving exactly-once semantics. No job uses a watermark, so late data is never dropped.

Lookups against earlier micro-batches are pruned to the current batch's key range, and partitions
are compacted into one every ``fold_every`` micro-batches, so streams do not slow down over time.
"""
