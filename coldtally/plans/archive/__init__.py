"""Jobs that analyze archived dashboard pages and how they changed over time."""
