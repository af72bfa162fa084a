"""Physical plans of the two large jobs: what must hold for them to scale.

The entries build and the feature build run no Python UDF, have no window
without a partition key, read only the lap columns they use with the timed-lap
filter pushed into the scan, and shuffle the entries once per partitioning."""

from __future__ import annotations

import re

import pytest

from pitwall.operators import features
from pitwall.plans import collection

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def entries(spark, tiny):
    return collection.build_entries(spark, tiny)


@pytest.fixture(scope="module")
def feature_plan(spark, entries, tmp_path_factory):
    """The feature plan over a stored entries table, so that only the
    feature build's own exchanges appear."""
    stored = str(tmp_path_factory.mktemp("plans") / "entries")
    entries.write.parquet(stored)
    return physical_plan(features.add_features(spark.read.parquet(stored), materialized=False))


def window_partitions(plan: str) -> list[str]:
    """The partition list of each physical window operator."""
    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)


def test_entries_run_without_python(entries):
    plan = physical_plan(entries)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_lap_scan_is_pruned_and_filtered(entries):
    lap_scan = next(line for line in physical_plan(entries).split("\n") if "laps.parquet" in line)
    assert "IsNotNull(lap_time_ms)" in lap_scan
    read_schema = lap_scan.split("ReadSchema: ")[1]
    for unused in ("sector1_ms", "tyre_life", "received_at", "lap_start_time"):
        assert unused not in read_schema


def test_features_run_without_python(feature_plan):
    assert not [n for n in PYTHON_NODES if n in feature_plan]


def test_every_feature_window_has_a_partition_key(feature_plan):
    parts = window_partitions(feature_plan)
    assert parts
    assert all(p.strip() for p in parts)


def test_features_shuffle_once_per_partitioning(feature_plan):
    keys = [re.sub(r"#\d+L?", "", k) for k in
            re.findall(r"Exchange hashpartitioning\(([^)]*?), \d+\)", feature_plan)]
    # The column means of the gap fill read the same features once more, so
    # each partitioning may appear in two copies of the plan; within one copy
    # the entries are shuffled by driver, season, team and circuit only.
    assert set(keys) == {"series_id, driver_abbreviation", "series_id, year",
                         "series_id, team_name", "series_id, circuit_name"}
    assert keys.count("series_id, driver_abbreviation") <= 2
