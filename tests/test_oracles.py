import datetime as dt
import os

import duckdb
import pytest

from triagelake.operators.audit import STORE_ERROR_SUMMARY_SQL
from triagelake.operators.deadletter import DEAD_LETTER_PEEK_SQL, DEAD_LETTER_REASON_SUMMARY_SQL
from triagelake.sources.messages import ENVELOPE_EXTRACT_SQL, MESSAGE_SCAN_SQL
from triagelake.operators.triage import SINK_ERROR_CLASSIFY_SQL
from triagelake.plans import queries
from triagelake.sources.raw_zone import RAW_RETENTION_SQL, RAW_ZONE_SCAN_SQL


def normalize(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def norm_value(value):
    value = normalize(value)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(records):
    return sorted((tuple(norm_value(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize(
    "name,sql,tables",
    [
        ("sink_error_classify", SINK_ERROR_CLASSIFY_SQL, ["store_faults"]),
        ("store_error_summary", STORE_ERROR_SUMMARY_SQL, ["store_faults"]),
        ("raw_retention", RAW_RETENTION_SQL, ["raw_changes"]),
        ("raw_zone_scan", RAW_ZONE_SCAN_SQL, ["raw_changes"]),
        ("message_scan", MESSAGE_SCAN_SQL, ["messages"]),
        ("envelope_extract", ENVELOPE_EXTRACT_SQL, ["messages"]),
        ("dead_letter_peek", DEAD_LETTER_PEEK_SQL, ["dead_letters"]),
        ("dead_letter_reason_summary", DEAD_LETTER_REASON_SUMMARY_SQL, ["dead_letters"]),
    ],
)
def test_query_matches_sql(spark, tables_dir, name, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = getattr(queries, name)(spark, tables_dir).collect()
    assert rows(got) == rows(expected)
