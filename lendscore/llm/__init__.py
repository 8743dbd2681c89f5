"""Preparing text corpora for language-model training: scoring, de-duplication, mixing, tokens and packing."""
