"""Data sources and sinks: staging tables, feed files and the warehouse."""
