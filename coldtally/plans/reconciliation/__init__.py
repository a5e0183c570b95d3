"""Jobs that determine each logger's registration status and diagnose pending loggers."""
