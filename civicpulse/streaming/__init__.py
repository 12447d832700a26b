"""Structured Streaming forms of ingestion-time validation and monitoring.

The raw layer is read as a stream of landed files (a file arrives whole, files arrive in landing
order). Per-batch work uses the same DataFrame operators as the batch jobs through
``foreachBatch``; every batch writes its outputs under its own batch id, so a batch re-run after a
restart overwrites its own partial output instead of adding to it.
"""
