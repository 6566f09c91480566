"""A Spark warehouse that builds a product-review star schema and rating reports from CSV feeds."""

__version__ = "0.1.0"
