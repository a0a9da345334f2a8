"""Streaming versions of the batch jobs, and monitors driven by incoming files."""
