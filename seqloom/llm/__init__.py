"""Preparing text corpora for language-model training: extraction, cleaning, scoring and packing."""
