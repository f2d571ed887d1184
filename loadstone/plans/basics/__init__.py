"""Standalone examples of the jobs' building blocks, each applied to a full dataset.

Run one to inspect a single stage of a job, or use it as a template for your own job.
"""
