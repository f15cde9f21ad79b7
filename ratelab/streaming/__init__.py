"""Structured Streaming jobs over the rating feeds.

Every job keeps its progress in a checkpoint folder and writes to a stored
table through a sink that tolerates a replayed micro-batch: the file sink,
per-batch folders rewritten in place, or keyed upserts whose merge rule is
an order-free maximum or minimum.  A stopped job restarted on the same
checkpoint therefore neither loses nor repeats rows.
"""
