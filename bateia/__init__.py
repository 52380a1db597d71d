"""Bateia transforms raw retail sales into Bronze, Silver and Gold tables with Apache Spark."""

__version__ = "0.1.0"
