"""Models learned from the data: geographic zones, terrain, feed behaviour and file dialects."""
