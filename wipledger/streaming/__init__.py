"""Structured Streaming jobs: incremental loads that checkpoint progress and survive restarts.

Each job reads a table as a file stream, processes micro-batches with
``foreachBatch``, and writes every batch attempt to a new folder
``batch_id=N/attempt=...``; nothing is ever overwritten or removed. A batch
replayed after a failure writes a second attempt, and readers keep exactly
one attempt per batch, which together with the checkpoint gives
exactly-once results. Final results are read back from those folders.
"""
