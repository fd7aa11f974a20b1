"""Spark jobs that ingest, clean, profile and classify HLA class I typings."""

__version__ = "0.1.0"
