"""Inputs: Parquet tables, folders of text files and CSV lines."""
