"""Reports and models over the warehouse table."""
