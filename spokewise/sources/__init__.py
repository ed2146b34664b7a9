"""Readers for input files and tables, and the table store for job output."""
