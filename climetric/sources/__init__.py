"""Readers and writers: landed tables, CSV files, result datasets and tables."""
