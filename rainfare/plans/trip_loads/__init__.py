"""Landing and loading trip files."""
