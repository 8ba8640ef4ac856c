"""Preparing text corpora for language-model training: filtering, dedup, privacy, mixing, tokens."""
