"""Structured Streaming jobs.

Each job processes all available data in micro-batches and returns its persisted result. Its
checkpoint and tables are stored under ``output``, so rerunning with the same folder, on a schedule
or after an interruption, resumes from there. No job uses a watermark, so late data is never dropped.
"""
