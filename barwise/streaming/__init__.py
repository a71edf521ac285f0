"""Structured Streaming jobs that keep the bar store, features and alerts current.

Bar lines arrive as files in a landing folder (one vendor delivery per file,
read in arrival order). Each micro-batch is applied with ``foreachBatch`` to
tables kept in place (see :mod:`barwise.plans.store`); progress is
checkpointed, and every batch update is idempotent, so a restart that
replays the last batch neither loses nor double-counts lines.
"""
