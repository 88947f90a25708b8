"""Windrow: Spark jobs for day-ahead production forecasting across a fleet of wind farms."""

__version__ = "0.1.0"
