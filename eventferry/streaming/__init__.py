"""Structured Streaming jobs. Each can be restarted at any point without losing or duplicating rows."""
