"""Footfall: load, validate, stream and analyse web-shop visits with PySpark."""

__version__ = "0.1.0"
