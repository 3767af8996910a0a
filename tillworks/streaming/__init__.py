"""Structured Streaming versions of the ingestion, reporting and alerting jobs.

Each takes a streaming DataFrame from any source and returns a writer that is fully configured
except for its trigger. Checkpoints are stored in the lake and every micro-batch is applied exactly
once, so a query can be restarted safely after a shutdown or failure at any point.
"""
