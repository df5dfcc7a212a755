"""Read-only checks for lost, altered, late or malformed data at every pipeline stage."""
