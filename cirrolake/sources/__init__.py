"""Data sources and sinks: API responses, landing files, tables and streams."""
