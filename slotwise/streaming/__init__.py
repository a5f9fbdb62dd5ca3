"""Structured Streaming jobs that can be stopped at any moment and resumed from their state folder."""
