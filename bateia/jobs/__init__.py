"""Batch jobs that write the lakehouse layers. Each is safe to rerun after a failure."""
