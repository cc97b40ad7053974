"""Models fitted in Spark on the full dataset. Only parameters are collected to the driver; scoring runs in SQL."""
