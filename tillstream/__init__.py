"""Spark pipelines that ingest card payments from CSV files and a message topic into a store and build reports."""

__version__ = "0.1.0"
