"""Vessel emission, position and marine weather analytics on Apache Spark."""

__version__ = "0.1.0"
