"""Jobs that match pending loggers to likely registry entries and backfill missing entries."""
