"""Jobs that build the dashboard's snapshot, pages, filter results and chart series."""
