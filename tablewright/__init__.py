"""Normalize dirty, flat order exports into validated relational tables on Spark."""

__version__ = "0.1.0"
