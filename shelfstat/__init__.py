"""Collect, clean and analyse rated book catalogs on Apache Spark."""

__version__ = "0.1.0"
