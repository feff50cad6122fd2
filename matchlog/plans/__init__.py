"""Batch jobs that read inputs, update stored tables and are safe to rerun after an interruption."""
