"""Readers for the input tables, the registry database, uploaded files and saved pages."""
