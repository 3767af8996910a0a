"""The batch pipeline: source files to bronze, bronze to silver, silver to the gold reports."""
