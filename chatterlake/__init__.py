"""A daily data lake for Hacker News and X activity, built on PySpark."""

__version__ = "0.1.0"
