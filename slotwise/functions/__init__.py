"""Column expressions for raw delivery data: file names, timestamps, CSV lines, JSON records and coordinates."""
