"""Readers for sales, CSV exports and request logs, and writers for job output."""
