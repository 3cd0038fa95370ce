import datetime as dt

from tests.conftest import attrs
from tests.helpers import T0, contracts_df, messages_df
from triagelake import schemas
from triagelake.streaming.store_stream import run_store_stream

NOW = dt.datetime(2026, 3, 2)
LIMIT = '{"type": "object", "required": ["limit"], "properties": {"limit": {"type": "number"}}}'
FIRST = [
    ("m1", '{"limit": 1}', attrs(event_id="a"), 100, 1),
    ("m2", '{"limit": 2}', attrs(event_id="a"), 90, 1),
    ("m3", "{", attrs(event_id="b"), 0, 1),
    # Two rows of one delivery: the one received first doesn't pass, so the delivery doesn't.
    ("m4", '{"limit": "4"}', attrs(event_id="c"), 0, 1),
    ("m4", '{"limit": 4}', attrs(event_id="c"), 1, 1),
    ("m5", '{"limit": 5}', attrs(event_id="old"), 0, 1),
]
SECOND = [
    # Received before what is stored, but it comes later.
    ("m6", '{"limit": 6}', attrs(event_id="a"), 10, 1),
    ("m7", '{"limit": 7}', attrs(event_id="b"), 20, 1),
    ("m8", '{"limit": 8}', attrs(event_id="d"), 30, 1),
    ("m8", '{"limit": 8}', attrs(event_id="d"), 60, 2),
]
OLD = ("tn-a#old", "tn-a", "old", "limit.changed", "as it was", "2026-01-01T00:00:00Z")


def run(spark, root):
    contracts = contracts_df(spark, [("limit.changed", LIMIT)])
    faults = spark.createDataFrame([("m8", 1, None, "timeout", T0)], schemas.STORE_FAULTS)
    stored = spark.createDataFrame([OLD], schemas.STORED_EVENTS)
    store = run_store_stream(spark, f"{root}/in", contracts, stored, faults, f"{root}/out", NOW, max_files_per_trigger=1)
    rows = store.read().collect()
    assert len(rows) == len({(r.client_id, r.event_id) for r in rows})
    return {r.event_id: r.payload for r in rows}


def land(spark, root, rows):
    messages_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")


def test_first_to_come_is_stored_for_good(spark, tmp_path):
    land(spark, tmp_path, FIRST)
    assert run(spark, tmp_path) == {"old": "as it was", "a": '{"limit": 2}'}
    # The query stops and resumes with more messages, then with none.
    land(spark, tmp_path, SECOND)
    want = {"old": "as it was", "a": '{"limit": 2}', "b": '{"limit": 7}', "d": '{"limit": 8}'}
    assert run(spark, tmp_path) == want
    assert run(spark, tmp_path) == want


def test_split_does_not_change_which_keys_are_stored(spark, tmp_path):
    land(spark, tmp_path, SECOND)
    land(spark, tmp_path, FIRST)
    assert set(run(spark, tmp_path)) == {"old", "a", "b", "d"}
