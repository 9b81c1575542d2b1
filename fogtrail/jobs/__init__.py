"""Batch jobs that read from paths, write their results and quarantine invalid input."""
