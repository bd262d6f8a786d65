"""Batch jobs that read, compute and write: loads, refreshes and report exports."""
