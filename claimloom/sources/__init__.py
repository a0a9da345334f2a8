"""Table definitions, readers and writers."""
