"""Streaming and batch analytics for bike-share trips on PySpark."""

__version__ = "0.1.0"
