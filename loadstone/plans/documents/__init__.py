"""Replication, marts, data quality checks and test data for the shop's document collections."""
