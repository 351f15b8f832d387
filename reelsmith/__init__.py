"""Clean, profile, reconcile and load messy film data with PySpark."""

__version__ = "0.1.0"
