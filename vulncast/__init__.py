"""Vulnerability feed analytics and top-ten risk forecasting on Apache Spark."""

__version__ = "0.1.0"
