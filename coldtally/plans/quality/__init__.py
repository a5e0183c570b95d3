"""Data quality checks for the stage and the registry."""
