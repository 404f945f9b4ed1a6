"""Electricity load analytics and next-hour forecasting for many grid zones, on Apache Spark."""

__version__ = "0.1.0"
