"""Basket analytics and shopping-trip classification on Apache Spark."""

__version__ = "0.1.0"
