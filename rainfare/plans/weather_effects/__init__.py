"""Weather effects on demand and tips."""
