"""Results do not depend on the session time zone: buckets, dates, labels
and parsed window starts are all UTC."""

import pytest

from thermoflow.plans import batch

QUERIES = ["hourly_means", "sensor_daily_summary", "trend_series", "alert_report",
           "normalize_alerts", "encode_alerts", "hourly_alert_counts", "archive_compaction"]


def _plain(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(spark, folder, name):
    rows = getattr(batch, name)(spark, folder).collect()
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_session_zone(spark, sf001, name):
    utc = _rows(spark, sf001, name)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        other = _rows(spark, sf001, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc
