"""Batch jobs that read input files and publish tables. Each is safe to rerun after an interruption."""
