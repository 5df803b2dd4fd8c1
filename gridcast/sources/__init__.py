"""Data sources and sinks: file systems, SQL databases and the weather service."""
