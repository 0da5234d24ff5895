"""Queries compared with independent DuckDB statements of their results."""

import datetime as dt

import duckdb
import pytest

from thermoflow.plans import batch

TABLES = ("reading_messages", "alert_messages", "archive_files")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    return v


@pytest.mark.parametrize("name,sql", [
    ("ingest_rate", batch.INGEST_RATE_SQL),
    ("duplicate_alert_report", batch.DUPLICATE_ALERT_REPORT_SQL),
    ("list_sensors", batch.LIST_SENSORS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, scale):
    folder = f"{data_root}/{scale}"
    cols, expected = _duck(folder, sql)
    got = getattr(batch, name)(spark, folder).select(*cols).collect()
    assert sorted(tuple(_norm(v) for v in r) for r in got) == sorted(
        tuple(_norm(v) for v in r) for r in expected)
