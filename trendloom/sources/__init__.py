"""Data sources: input tables, message topics and the shared work directory."""
