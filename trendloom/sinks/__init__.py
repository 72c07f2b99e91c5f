"""Idempotent sinks that stay consistent when a write is retried or partially fails."""
