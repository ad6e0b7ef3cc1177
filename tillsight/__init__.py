"""Analytics for weekly retail point-of-sale data on Apache Spark."""

__version__ = "0.1.0"
