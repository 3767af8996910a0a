"""PII handling: data masking, development extracts and erasure."""
