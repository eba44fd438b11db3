"""Outputs: text result files that never overwrite and leave nothing behind on failure."""
