"""Structured Streaming jobs over the request log and arriving corpus files.

Every sink is written with ``foreachBatch`` into a folder named after the
batch id, overwritten when a batch is replayed, so a restart from the
stream checkpoint neither loses nor repeats a batch's output. Only those
per-batch folders, and the derived count partitions a batch recomputes,
are ever overwritten; batch jobs elsewhere refuse to write over existing
data.
"""
