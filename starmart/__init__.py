"""Dimensional warehouse jobs for marketplace data, written for Apache Spark."""

__version__ = "0.1.0"
