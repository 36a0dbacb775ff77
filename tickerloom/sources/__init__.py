"""Data sources and sinks: input tables, CSV staging folders and the table store."""
