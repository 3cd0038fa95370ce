"""Event traces, latencies, split records and expiry on small made-up rows."""

import datetime as dt

from tests.conftest import attrs
from tests.helpers import T0
from triagelake import schemas
from triagelake.operators import audit, changes, trace
from triagelake.sources import raw_zone

OUTCOMES = (
    "message_id string, attempt int, client_id string, event_id string, event_type string, outcome string, "
    "redeliver boolean, dead_letter_route string, received_at timestamp"
)


def test_every_event_ends_somewhere(spark):
    rows = [
        ("m1", 1, "c", "live", "T", "stored", False, None, T0), ("m2", 1, "c", "kept", "T", "stored", False, None, T0),
        ("m3", 1, "c", "bad", "T", "contract_violation", False, "direct", T0), ("m4", 1, "c", "late", "T", "retry", True, None, T0),
        ("m5", 1, "c", "lost", "T", "retry", True, None, T0), ("m5", 2, "c", "lost", "T", "duplicate", False, None, T0),
    ]
    letters = spark.createDataFrame(
        [("m3", "x", attrs("c", "bad", "T"), T0, 1, None, None, T0), ("m9", "x", attrs("c", "old", "T"), T0, 3, None, None, T0)],
        schemas.DEAD_LETTERS,
    )
    stored = spark.createDataFrame([("c#gone", "c", "gone", "T", "{}", "")], schemas.STORED_EVENTS)
    latest = spark.createDataFrame(
        [("c#live", "live", "INSERT", 2), ("c#gone", "gone", "REMOVE", 3)], "id string, event_id string, event_name string, changes long"
    )
    found = trace.event_trace(spark.createDataFrame(rows, OUTCOMES), stored, letters, latest).collect()
    assert {r["event_id"]: (r["deliveries"], r["in_store"], r["dead_letters"], r["changes"], r["status"]) for r in found} == {
        "live": (1, True, 0, 2, "live"), "gone": (0, True, 0, 3, "deleted"), "kept": (1, True, 0, 0, "stored"),
        "bad": (1, False, 1, 0, "dead_lettered"), "old": (0, False, 1, 0, "dead_lettered"),
        "late": (1, False, 0, 0, "pending"), "lost": (2, False, 0, 0, "missing"),
    }


def test_latency_percentiles_are_exact(spark):
    n = 20
    outcomes = spark.createDataFrame([(str(i), 1, "T", "stored") for i in range(n + 3)], "message_id string, attempt int, event_type string, outcome string")
    spans = [(str(i), 1, T0, T0 + dt.timedelta(microseconds=(i + 1) * 1000 + 999)) for i in range(n)]
    spans += [(str(n), 1, T0, None), (str(n + 1), 1, T0, T0 - dt.timedelta(seconds=1)), ("unknown", 1, T0, T0)]
    row = audit.delivery_latency(outcomes, spark.createDataFrame(spans, schemas.DELIVERY_SPANS)).first()
    assert tuple(row) == ("T", "stored", 23, 20, 1, 10, 19, 20, 20)


def test_records_end_where_their_object_closes(spark):
    cases = {
        '{"a":1}xyz{"b":2}': ['{"a":1}', 'xyz{"b":2}'],
        '{"a":{"b":1}{"c":2}': ['{"a":{"b":1}{"c":2}'],
        ' {"a":"}{"} \n{"b":"\\"}{"}{"c': ['{"a":"}{"}', '{"b":"\\"}{"}', '{"c'],
        '{"a":[{"b":1},{"c":2}]}tail ': ['{"a":[{"b":1},{"c":2}]}', "tail"],
        "": [], " \n": [], "plain": ["plain"], '}{"a":1}{': ['}{"a":1}', "{"],
        '{"a":{}}' * 500: ['{"a":{}}'] * 500,
    }
    lines = spark.createDataFrame([("p", i, value) for i, value in enumerate(cases)] + [("p", -1, None)], schemas.RAW_LINES)
    found = {}
    for row in changes.split_concatenated_json(lines).orderBy("line_no", "seq").collect():
        found.setdefault(row["line_no"], []).append(row["record"])
    assert found == {i: pieces for i, pieces in enumerate(cases.values()) if pieces}


def test_expiry_empties_old_days_of_a_copied_raw_zone(spark, tmp_path):
    lines = spark.createDataFrame(
        [("raw/year=2026/month=01/day=05/f", 1, "old"), ("raw/year=2026/month=03/day=05/f", 1, "new"), ("elsewhere", 1, "undated")],
        schemas.RAW_LINES,
    )
    raw_zone.copy_lines(lines, str(tmp_path))
    raw_zone.register_raw_zone(spark, "copied_raw_zone", f"{tmp_path}/raw")
    assert raw_zone.expire_raw_days(spark, "copied_raw_zone", lines, dt.date(2026, 4, 1)) == [dt.date(2026, 1, 5)]
    assert {r["value"] for r in spark.table("copied_raw_zone").collect()} == {"new", "undated"}
    spark.sql("DROP TABLE copied_raw_zone")
