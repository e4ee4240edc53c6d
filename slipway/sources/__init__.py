"""Raw-table scans, declared schemas and stored tables."""
