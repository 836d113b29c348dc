"""Category trend analytics on Spark.

Raw dated, categorised records (paper metadata snapshots, weekly deliveries or
raw JSON files) become monthly counts per category; from those counts the
library computes year-over-year growth, share, volatility, momentum, rolling
averages, compound growth, seasonality and rankings, and the tables behind
charts and reports. Every operator is a DataFrame transformation built from
Spark's own expressions, and works per segment (a feed, an archive) in one job.
"""
