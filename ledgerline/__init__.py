"""Change-log label history and SAR value attribution as Spark DataFrame jobs."""

__version__ = "0.1.0"
