"""Corpus preparation for language-model training: filtering, near-duplicates, redaction, packing."""
