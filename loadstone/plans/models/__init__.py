"""Models trained on historical shop and sensor data.

Each job trains on data before a split date, stores its model and output in the warehouse, and
writes evaluation metrics for the holdout period to the table ``<name>_quality``.
"""
