"""Incremental loads of weekly batches into stored tables, without a full reload. Every job is idempotent."""
