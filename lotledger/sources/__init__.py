"""Data sources and sinks: input tables, CSV files and persisted tables."""
