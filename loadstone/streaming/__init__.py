"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Late rows are never dropped, and results are independent of micro-batch boundaries.
"""
