"""Reports, their publication as snapshots and CSV, refreshes and the database extract."""
