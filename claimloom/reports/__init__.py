"""Read-only reports over the stored tables."""
