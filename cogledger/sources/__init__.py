"""Data sources and sinks: input tables, text files and persisted tables."""
