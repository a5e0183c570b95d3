"""Batch jobs, organized by subject area.

Every job is a function that takes a SparkSession and a table source and returns a DataFrame. Jobs
that write data accept an ``output`` directory, which defaults to the shared scratch space.
"""
