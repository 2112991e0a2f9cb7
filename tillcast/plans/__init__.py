"""Batch jobs and reports.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs that write accept an ``output`` directory
and add one commit per run. If it is omitted, they write to scratch storage that lasts for the application's lifetime.
"""
