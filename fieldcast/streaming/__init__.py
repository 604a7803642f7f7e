"""Incremental maintenance of tables from arriving feed batches (Structured Streaming)."""
