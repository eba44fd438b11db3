"""Preparing text corpora for language-model training: each module is one operator with its query."""
