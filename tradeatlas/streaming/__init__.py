"""Structured Streaming jobs: feed ingest, live snapshots and request answering.

Most sinks are written with ``foreachBatch`` into tables partitioned by batch id
with dynamic partition overwrite: a batch replayed after a failure rewrites
exactly its own partition, so every write is idempotent.  Readers reduce the
partitions with an associative, idempotent maximum, so the table read equals
one uninterrupted run whatever the split into batches.
"""
