"""Order intake, fraud screening, storage and revenue analytics on Apache Spark."""

__version__ = "0.1.0"
