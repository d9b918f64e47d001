"""Batch jobs that modify stored tables and files. All are safe to rerun after a failure."""
