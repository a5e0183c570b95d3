"""SLA metrics for the time from logger delivery to registration."""
