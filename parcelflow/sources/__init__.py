"""Sources and sinks: source tables, scans, bronze batches, CSV and SQL."""
