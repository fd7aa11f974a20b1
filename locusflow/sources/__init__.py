"""Readers and writers for input tables, JSON pages and records, CSV files and saved tables."""
