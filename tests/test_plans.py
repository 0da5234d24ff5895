"""Plan shapes: built-in expressions only, pruned scans, bounded top-N."""

import pytest

from thermoflow.plans import batch

CORE = ["decode_readings", "windowed_alerts", "alert_feed", "normalize_alerts",
        "recent_readings_per_sensor", "latest_reading_per_key", "sensor_daily_summary",
        "archive_inventory", "custom_threshold_alerts", "late_reading_report"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.windowed_alerts(spark, sf001))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,value:binary>" in plan


def test_per_sensor_top_n_is_limited_before_the_shuffle(spark, sf001):
    df = batch.recent_readings_per_sensor(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_global_recent_list_is_a_top_n(spark, sf001):
    plan = _plan(batch.recent_readings(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_default_rules_need_no_nested_loop(spark, sf001):
    plan = _plan(batch.custom_threshold_alerts(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_retention_is_checked_before_decoding(spark, sf001):
    plan = _plan(batch.retain_recent(spark, sf001, as_of="2025-02-06T00:00:00Z"))
    assert "GreaterThanOrEqual(ingest_time" in plan
