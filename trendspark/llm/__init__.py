"""Preparing text corpora for language-model training: formatting, filtering, deduplication, mixing and packing."""
