"""Column expressions for timestamps, JSON, CSV fields and event business rules."""
