"""Writers of counts, statistics, summaries, pivots and text reports."""
