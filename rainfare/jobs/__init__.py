"""Batch jobs that modify stored data. Each can be safely interrupted and rerun."""
