"""Data sources and sinks: input tables, CSV files, topics and job-managed tables."""
