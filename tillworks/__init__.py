"""Batch and streaming analytics for web-shop transactions, built on PySpark."""

__version__ = "0.1.0"
