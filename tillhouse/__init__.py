"""A retail data warehouse on Spark that builds a star schema and shopper analytics from point-of-sale data."""

__version__ = "0.1.0"
