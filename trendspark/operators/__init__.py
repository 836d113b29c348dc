"""DataFrame operators: ingest, per-category statistics, series, rankings,
segment summaries, merges and report tables."""
