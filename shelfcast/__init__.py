"""Demand analytics and forecasting for daily store and product sales, on Apache Spark."""

__version__ = "0.1.0"
