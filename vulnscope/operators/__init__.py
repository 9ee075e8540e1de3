"""Generic DataFrame operators with no image- or vulnerability-specific logic."""
