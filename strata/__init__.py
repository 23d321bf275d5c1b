"""A PySpark medallion warehouse (Bronze, Silver, Gold) for dated e-commerce snapshots."""

__version__ = "0.1.0"
