"""Data quality audits of how permissive parsing, validation and joins affect the data."""
