"""Batch processing of change feeds: merges, incremental report refreshes and history tables."""
