"""A retail lakehouse on Spark that turns a shop's file exports into cleaned tables and reports."""

__version__ = "0.1.0"
