"""Loadstone: batch and streaming ETL on Spark, from raw files and documents to data marts."""

__version__ = "0.1.0"
