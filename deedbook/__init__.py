"""Deedbook: loading, reporting and modelling of registered property sales on Apache Spark."""

__version__ = "0.1.0"
