"""Readers for file drops, object stores, plain CSV and JSON directories, and streams."""
