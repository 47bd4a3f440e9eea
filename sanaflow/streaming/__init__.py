"""Structured Streaming versions of the stateful jobs.

Each job reads a table as a file stream, keeps its state either in Spark's
streaming state store (aggregations) or in a versioned table updated from
``foreachBatch``, and records progress in a checkpoint folder, so a restart
neither loses nor double-counts rows. Table updates are keyed by the batch
id: a replayed batch is recognised and skipped.
"""
