"""Idempotent writers that produce the same output when a job is retried."""
