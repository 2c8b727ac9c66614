"""Market-wide ownership concentration analytics for listed securities, built on Spark."""

__version__ = "0.1.0"
