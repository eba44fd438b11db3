"""Column expressions: line and word splitting, normalisation, and CSV field tests."""
