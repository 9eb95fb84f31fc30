"""Batch and streaming analytics for the event feeds of an online shop, on Apache Spark."""

__version__ = "0.1.0"
