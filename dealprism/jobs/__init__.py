"""Batch jobs that create and maintain tables. Each is safe to rerun after an interruption."""
