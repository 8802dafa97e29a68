"""Corpus preparation for language-model training: clean, de-duplicate, encode and search texts."""
