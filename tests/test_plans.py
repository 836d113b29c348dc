"""Physical plans: no Python evaluation, pruned scans, and no whole-segment windows over records."""

from __future__ import annotations

import pytest

from trendspark.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["category_stats", "feed_summary_table", "record_keys", "snapshot_file_counts"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_record_scan_reads_only_key_fields(spark, sf001):
    plan = _plan(queries.counts_since(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "abstract" not in schema and "authors" not in schema and "categories" in schema


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(queries.counts_prefix(spark, sf001))
    assert plan.count("HashAggregate") >= 2
