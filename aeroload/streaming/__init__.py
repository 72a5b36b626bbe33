"""Structured Streaming jobs over landed pages.

The page stream is a file source over a landing folder, read in micro-batches.
Each batch's output is written with dynamic partition overwrite under the batch
id, so a batch that is re-run after a restart replaces its own output instead
of adding to it; together with the query checkpoint this gives exactly-once
results.
"""
