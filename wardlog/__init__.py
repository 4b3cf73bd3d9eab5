"""Security log analytics on Spark: ingestion, detection rules, investigations and models."""

__version__ = "0.1.0"
