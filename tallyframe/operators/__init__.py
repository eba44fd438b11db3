"""Reusable DataFrame operators: tokens, pairs and carry, row numbering, sketches, MinHash, graphs."""
