"""Idempotent batch jobs that read input, apply operators and write output tables."""
