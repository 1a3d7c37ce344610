"""Behavioural analytics on web and game event logs, as Spark DataFrame jobs."""

__version__ = "0.1.0"
