"""Structured Streaming jobs: snapshot ingest, quality checks and alerts.

All three read Parquet files as they land in a folder and write through
``foreachBatch``.  Every batch write is idempotent (a batch's output replaces
its own ``batch_id`` partition, or the merge it performs gives the same table
when repeated), so a restart from the checkpoint that replays the last batch
neither loses nor repeats rows.
"""
