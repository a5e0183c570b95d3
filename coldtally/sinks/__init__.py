"""Writers for CSV folders, workbooks, reports, snapshots and pages."""
