"""Collect, load and analyse company financial statements and share prices on Spark."""

__version__ = "0.1.0"
