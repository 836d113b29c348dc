"""Snapshot merges against a brute-force pick, and the streaming counts against batch counts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from trendspark.operators.ingest import monthly_counts
from trendspark.streaming.monthly_counts import run_until_caught_up


def _rec(pid, created, update, cats="a.X", n_versions=1, title="t"):
    versions = None if n_versions is None else [{"version": f"v{i}", "created": created} for i in range(n_versions)]
    return (pid, None, None, title, None, None, None, None, None, cats, versions, update)


def _t(day, hour=0):
    return dt.datetime(2026, 7, day, hour)


def test_stream_resumes_and_equals_batch(spark, sf001, scratch):
    deliveries = spark.read.parquet(f"{sf001}/preprint_batches.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = os.path.join(scratch, "counts")
    weeks = sorted(r[0] for r in deliveries.select("batch_no").distinct().collect())
    for week in weeks[:3]:
        deliveries.where(F.col("batch_no") == week).write.parquet(f"{arrivals}/week={week:04d}")
    first = run_until_caught_up(spark, arrivals, checkpoint, sink, files_per_trigger=1)
    assert first.count() > 0
    for week in weeks[3:]:
        deliveries.where(F.col("batch_no") == week).write.parquet(f"{arrivals}/week={week:04d}")
    streamed = run_until_caught_up(spark, arrivals, checkpoint, sink, files_per_trigger=1)
    batch = monthly_counts(deliveries)
    key = ["year_month", "main_cat"]
    a = streamed.toPandas().sort_values(key).reset_index(drop=True)
    b = batch.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a[key + ["count"]], b[key + ["count"]], check_dtype=False)
    again = run_until_caught_up(spark, arrivals, checkpoint, sink, files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, streamed.collect()))
