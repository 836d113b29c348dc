"""Readers: paper records, saved counts, raw snapshot files and saved results."""
