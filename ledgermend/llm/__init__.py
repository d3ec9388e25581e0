"""Corpus preparation for language-model training: search, filtering, de-duplication, tokens."""
