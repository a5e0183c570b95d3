"""Batch jobs that apply change data capture (CDC) feeds to stored tables."""
