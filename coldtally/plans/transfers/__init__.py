"""Data ingestion and export: the registry database, uploaded files and CSV exports."""
