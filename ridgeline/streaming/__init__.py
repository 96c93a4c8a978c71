"""Structured Streaming versions of the sales and delivery loads.

Every stream keeps its progress in a checkpoint folder, so a stopped query
started again with the same checkpoint continues where it left off: file
sinks commit each micro-batch exactly once, and ``foreachBatch`` sinks write
one versioned part per batch id, of which readers take a single committed
copy.  Nothing is ever dropped for arriving late.
"""
