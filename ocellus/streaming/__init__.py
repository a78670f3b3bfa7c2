"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive months late and must still be counted, so no job uses a watermark. Each micro-batch is
committed atomically with its batch ID, giving exactly-once output across failures and restarts.

A batch appends rows only for the keys it contains, however late they arrive. Every ``fold_after`` batches,
a table's newest segments are compacted into one. Tables in which newer rows update older ones are
merge-on-read: query them through the reader function named in the job's docstring.
"""
