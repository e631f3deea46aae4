"""Staging loads, daily metrics and analytics for multi-currency payments, on Apache Spark."""

__version__ = "0.1.0"
