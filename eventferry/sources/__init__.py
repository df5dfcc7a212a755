"""Data sources and sinks: folders, tables, topics, CSV files and connectors."""
