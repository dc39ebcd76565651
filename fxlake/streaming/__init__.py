"""Structured Streaming jobs: loading landed files and keeping the models current.

Every job reads its source table as a file stream, handles each micro-batch
with ``foreachBatch`` (or a streaming aggregation whose state Spark keeps per
key), and writes to tables below a folder, with its progress in a streaming
checkpoint folder. Batch handlers are idempotent, so a batch replayed after a
failure changes nothing; results do not depend on batch boundaries or on the
order in which raw rows arrive.
"""
