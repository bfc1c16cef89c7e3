"""Milepost: distances over weighted route networks, computed with Spark."""

__version__ = "0.1.0"
