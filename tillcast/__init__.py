"""PySpark jobs for sales feature engineering, boosted-tree models and forecasting."""

__version__ = "0.1.0"
