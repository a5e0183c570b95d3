"""Pending logger reports and their underlying summaries."""
