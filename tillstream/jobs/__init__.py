"""Batch jobs with parameterised output locations. Each is safe to rerun after a failure."""
