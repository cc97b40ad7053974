"""Revenue and churn warehouse for subscription businesses, built on PySpark."""

__version__ = "0.2.0"
