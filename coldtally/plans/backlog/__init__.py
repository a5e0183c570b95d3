"""Jobs that report the size, age and distribution of the pending backlog."""
