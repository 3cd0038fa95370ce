import datetime as dt

import pytest
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators.contracts import ContractSet
from triagelake.operators.triage import TRIAGE_COLUMNS, triage
from triagelake.streaming import monitors
from triagelake.streaming.triage_stream import read_message_stream, run_stream_triage

from tests.conftest import attrs
from tests.helpers import contracts_df, empty, messages_df

LIMIT = '{"type": "object", "required": ["account"], "properties": {"account": {"type": "string"}}}'
NOW = dt.datetime(2026, 3, 2)

FIRST = [
    ("m1", '{"account":"1"}', attrs(event_id="k1"), 100, 1),
    ("m2", "{", attrs(event_id="k2"), 110, 1),
    ("m3", '{"account":1}', attrs(event_id="k3"), 120, 1),
]
# The second file holds an earlier delivery of k1, so it must win across micro-batches.
SECOND = [
    ("m4", '{"account":"0"}', attrs(event_id="k1"), 50, 1),
    ("m1", '{"account":"1"}', attrs(event_id="k1"), 100, 1),
    ("m5", '{"account":"5"}', attrs(client_id="tn-b", event_id="k1"), 130, 1),
]


def write_files(spark, root):
    messages_df(spark, FIRST).coalesce(1).write.parquet(root)
    messages_df(spark, SECOND).coalesce(1).write.mode("append").parquet(root)


def test_stream_triage_equals_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    write_files(spark, source)
    cdf = contracts_df(spark, [("limit.changed", LIMIT)])
    stored = empty(spark, schemas.STORED_EVENTS)
    job = run_stream_triage(spark, source, cdf, stored, None, str(tmp_path / "out"), str(tmp_path / "ck"), NOW, 1)
    batch = triage(messages_df(spark, FIRST + SECOND), ContractSet([("limit.changed", LIMIT)]), stored, None)
    assert sorted(job.decisions().collect()) == sorted(batch.select(*TRIAGE_COLUMNS).collect())
    outcomes = {r["message_id"]: r["outcome"] for r in job.decisions().collect()}
    assert outcomes == {"m1": "duplicate", "m2": "malformed_json", "m3": "contract_violation", "m4": "stored",
                        "m5": "stored"}
    keys = [tuple(r) for r in job.event_store.read().select("client_id", "event_id").collect()]
    assert len(keys) == len(set(keys))


def test_stream_monitors_equal_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    write_files(spark, source)
    cs = ContractSet([("limit.changed", LIMIT)])
    stored = empty(spark, schemas.STORED_EVENTS)
    counts = monitors.run_outcome_counts(read_message_stream(spark, source, 1), cs, None, stored, str(tmp_path / "c"))
    got = {(r["client_id"], r["outcome"]): r["deliveries"] for r in counts.collect()}
    assert got == {("tn-a", "stored"): 1, ("tn-a", "duplicate"): 1, ("tn-a", "malformed_json"): 1,
                   ("tn-a", "contract_violation"): 1, ("tn-b", "stored"): 1}
    windows = monitors.run_rejection_windows(read_message_stream(spark, source, 1), cs, None, str(tmp_path / "w"))
    total = windows.agg(F.sum("deliveries"), F.sum("rejected"), F.sum("malformed")).first()
    assert tuple(total) == (5, 1, 1)


# Two rows of one delivery that differ; which of them counts must not depend on which comes first.
CONFLICTING = [
    ("c1", '{"account":"1"}', attrs(event_id="k1"), 20, 1),
    ("c1", "{", attrs(event_id="k1"), 10, 1),
    ("c2", '{"account":"2"}', attrs(event_id="k2"), 400, 1),
    ("c2", '{"account":2}', attrs(client_id="tn-b", event_id="k2"), 400, 1),
    ("c3", '{"account":"3"}', attrs(event_id="k2"), 30, 1),
    ("c4", '{"account":"4"}', attrs(event_id="old"), 40, 1),
    ("c5", '{"account":"5"}', attrs(event_id="k5"), 900, 2),
    ("c5", '{"account":"5"}', attrs(event_id="k6"), 50, 2),
    ("c6", '{"account":"6"}', attrs(event_id="k6"), 60, 1),
]


@pytest.mark.parametrize("order", [1, -1])
def test_stream_monitors_take_back_earlier_counts(spark, tmp_path, order):
    cs = ContractSet([("limit.changed", LIMIT)])
    old = ("tn-a#old", "tn-a", "old", "limit.changed", "as it was", "2026-01-01T00:00:00Z")
    stored = spark.createDataFrame([old], schemas.STORED_EVENTS)
    batch = triage(messages_df(spark, CONFLICTING), cs, stored, None)
    rows = CONFLICTING[::order]
    # The queries stop after the first rows, then resume where they were.
    for part in (rows[::2], rows[1::2]):
        messages_df(spark, part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = read_message_stream(spark, str(tmp_path / "in"), 1)
        counts = monitors.run_outcome_counts(stream, cs, None, stored, str(tmp_path / "c"))
        windows = monitors.run_rejection_windows(stream, cs, None, str(tmp_path / "w"))
    want = batch.groupBy("client_id", "outcome").count()
    assert sorted(counts.collect()) == sorted(want.collect())
    want = batch.groupBy("client_id", F.window("received_at", "5 minutes").start.alias("start")).agg(
        F.count("*"), F.count_if(F.col("decision") == "TO_DLQ"), F.count_if(F.col("outcome") == "malformed_json")
    )
    assert sorted(windows.collect()) == sorted(want.collect())


def test_outcome_counts_make_no_calls_to_a_state_store(spark, tmp_path):
    messages_df(spark, FIRST).write.parquet(str(tmp_path / "in"))
    stream = read_message_stream(spark, str(tmp_path / "in"))
    stored = empty(spark, schemas.STORED_EVENTS)
    monitors.run_outcome_counts(stream, ContractSet([("limit.changed", LIMIT)]), None, stored, str(tmp_path / "c"))
    checkpoint = tmp_path / "c" / "checkpoints" / "outcomes"
    assert (checkpoint / "commits").exists() and not (checkpoint / "state").exists()


def test_stream_decisions_are_made_without_bodies(spark, tmp_path):
    messages_df(spark, FIRST).write.parquet(str(tmp_path / "in"))
    args = contracts_df(spark, [("limit.changed", LIMIT)]), empty(spark, schemas.STORED_EVENTS), None
    job = run_stream_triage(spark, str(tmp_path / "in"), *args, str(tmp_path / "out"), str(tmp_path / "ck"), NOW)
    assert "body" not in job.decisions()._jdf.queryExecution().executedPlan().toString()
