"""Readers and writers for tables with declared schemas, incoming CSV files, result files and batch-appended tables."""
