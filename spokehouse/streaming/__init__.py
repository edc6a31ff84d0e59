"""Incremental ingestion: streamed order lines and merged customer batches."""
