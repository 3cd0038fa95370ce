import datetime as dt

from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import audit, deadletter, store
from triagelake.operators.contracts import ContractSet
from triagelake.operators.triage import TRIAGE_COLUMNS, first_write_wins, sink_error_classify, triage
from triagelake.plans.triage_job import run_batch_triage
from triagelake.sources.tablelog import TableLog

from tests.conftest import attrs
from tests.helpers import T0, contracts_df, empty, messages_df

LIMIT = (
    '{"type": "object", "required": ["account"], "properties": {"account": {"type": "string"}, '
    '"limit": {"type": "number"}, "opened": {"type": "string", "format": "date"}}}'
)
NOW = dt.datetime(2026, 3, 2, 0, 0, 0, 120000)


def contracts(spark):
    return ContractSet([("limit.changed", LIMIT)])


def outcomes_of(spark, rows, stored=None, faults=None):
    msgs = messages_df(spark, rows)
    stored = stored if stored is not None else empty(spark, schemas.STORED_EVENTS)
    out = triage(msgs, contracts(spark), stored, faults)
    return {(r["message_id"], r["attempt"]): r for r in out.collect()}


def test_bodies_are_stored_or_dead_lettered_by_their_contract(spark):
    bodies = {
        '{"account": "7"}': "stored",
        '{"limit": 0.5, "account": "7", "opened": "2024-02-29"}': "stored",
        '{"account": "7", "opened": "2023-02-29"}': "contract_violation",
        '{"limit": 3}': "contract_violation",
        '["account"]': "contract_violation",
    }
    rows = [(f"m{i}", body, attrs(event_id=f"k{i}"), i, 1) for i, body in enumerate(bodies)]
    got = outcomes_of(spark, rows)
    assert [got[f"m{i}", 1]["outcome"] for i in range(len(bodies))] == list(bodies.values())
    for row in got.values():
        stored = row["outcome"] == "stored"
        assert (row["decision"], row["redeliver"], row["dead_letter_route"]) == (
            ("ACK", False, None) if stored else ("TO_DLQ", False, "direct"))


def test_decision_table_precedence(spark):
    got = outcomes_of(
        spark,
        [
            ("bad", "{'a':1}", attrs(event_type="nope"), 0, 1),  # malformed wins over unknown type
            ("bad3", "{", attrs(), 0, 3),
            ("unk", "{}", attrs(event_type="Limit.changed"), 0, 1),
            ("nokey", '{"account":"a"}', attrs(event_id=""), 0, 1),
            ("first", '{"account":"a"}', attrs(event_id="k"), 10, 1),
            ("later", '{"account":"b"}', attrs(event_id="k"), 20, 1),
            ("tenant2", '{"account":"a"}', attrs(client_id="tn-b", event_id="k"), 30, 1),
            ("invalid_first", '{"account":1}', attrs(event_id="q"), 0, 1),
            ("valid_second", '{"account":"1"}', attrs(event_id="q"), 5, 1),
        ],
    )
    o = {k[0]: v["outcome"] for k, v in got.items()}
    assert o == {
        "bad": "malformed_json", "bad3": "malformed_json", "unk": "unknown_event_type", "nokey": "invalid_key",
        "first": "stored", "later": "duplicate", "tenant2": "stored", "invalid_first": "contract_violation",
        "valid_second": "stored",
    }
    assert got[("bad", 1)]["redeliver"] and got[("bad", 1)]["dead_letter_route"] is None
    assert got[("bad", 1)]["decision"] is None
    assert not got[("bad3", 3)]["redeliver"] and got[("bad3", 3)]["dead_letter_route"] == "redrive"


def test_store_faults_and_existing_keys(spark):
    faults = spark.createDataFrame(
        [
            ("r", 1, "ThrottlingException", "slow down", T0),
            ("r3", 3, None, "context deadline exceeded", T0),
            ("p", 1, "throttlingexception", "lower case code", T0),
            ("c", 1, "ConditionalCheckFailedException", "conflict", T0),
        ],
        schemas.STORE_FAULTS,
    )
    stored = spark.createDataFrame(
        [("tn-a#old", "tn-a", "old", "limit.changed", '{"account":"0"}', "2026-01-01T00:00:00Z")],
        schemas.STORED_EVENTS,
    )
    got = outcomes_of(
        spark,
        [
            ("r", '{"account":"1"}', attrs(event_id="e1"), 0, 1),
            ("r3", '{"account":"1"}', attrs(event_id="e2"), 0, 3),
            ("p", '{"account":"1"}', attrs(event_id="e3"), 0, 1),
            ("c", '{"account":"1"}', attrs(event_id="e4"), 0, 1),
            ("o", '{"account":"1651"}', attrs(event_id="old"), 0, 1),
        ],
        stored=stored,
        faults=faults,
    )
    o = {k[0]: (v["outcome"], v["decision"], v["redeliver"], v["dead_letter_route"]) for k, v in got.items()}
    assert o["r"] == ("retry", "RETRY", True, None)
    assert o["r3"] == ("retry", "RETRY", False, "redrive")
    assert o["p"] == ("store_error", "TO_DLQ", False, "direct")
    assert o["c"] == ("duplicate", "ACK", False, None)
    assert o["o"] == ("duplicate", "ACK", False, None)
    classes = {r["message_id"]: r["error_class"] for r in sink_error_classify(faults).collect()}
    assert classes == {"r": "retryable", "r3": "retryable", "p": "permanent", "c": "conflict"}


def test_repeated_rows_count_once_and_order_does_not_matter(spark):
    rows = [
        ("a", '{"account":"1"}', attrs(event_id="k"), 5, 1),
        ("a", '{"account":"1"}', attrs(event_id="k"), 5, 1),
        ("b", '{"account":"2"}', attrs(event_id="k"), 1, 1),
    ]
    one = outcomes_of(spark, rows)
    two = outcomes_of(spark, list(reversed(rows)))
    assert len(one) == 2
    assert {k: v["outcome"] for k, v in one.items()} == {k: v["outcome"] for k, v in two.items()}
    assert one[("b", 1)]["outcome"] == "stored"
    fww = first_write_wins(messages_df(spark, rows), contracts(spark)).first()
    assert (fww["message_id"], fww["candidates"]) == ("b", 2)


def test_stored_row_id_payload_and_created_at(spark):
    msgs = messages_df(spark, [("m", ' {"account" : "1"} ', attrs(client_id=None, event_id="e"), 0, 1)])
    out = triage(msgs, contracts(spark), empty(spark, schemas.STORED_EVENTS), None)
    row = store.stored_event_row(out, NOW).first()
    assert (row["id"], row["client_id"], row["payload"], row["created_at"]) == (
        "#e", "", ' {"account" : "1"} ', "2026-03-02T00:00:00.12Z")
    whole = store.stored_event_row(out, dt.datetime(2026, 3, 2)).first()
    assert whole["created_at"] == "2026-03-02T00:00:00Z"


def test_batch_job_sinks_and_replay(spark, tmp_path):
    rows = [
        ("m1", '{"account":"1"}', attrs(event_id="e1"), 0, 1),
        ("m2", "not json", attrs(event_id="e2"), 1, 1),
        ("m3", '{"account":2}', attrs(event_id="e3", extra=("Binary", None, b"\x00\x01", None, None)), 2, 1),
    ]
    msgs = messages_df(spark, rows)
    cdf = contracts_df(spark, [("limit.changed", LIMIT)])
    store_log = TableLog(spark, str(tmp_path / "store"), schemas.STORED_EVENTS)
    run = run_batch_triage(spark, msgs, cdf, store_log, None, str(tmp_path / "out"), 1, NOW)
    assert store_log.read().count() == 1
    letters = run.dead_letters.read().collect()
    assert [(r["message_id"], r["reason"], r["route"]) for r in letters] == [("m3", "contract_violation", "direct")]
    assert letters[0]["attributes"]["extra"]["binary_value"] == bytearray(b"\x00\x01")
    assert [r["message_id"] for r in run.retry_set.collect()] == ["m2"]
    m = run.metrics.first()
    assert m["stored"] + m["duplicates"] == m["acknowledged"]
    assert m["malformed"] + m["acknowledged"] + m["retried"] + m["rejected"] == m["received"]
    log = {r["message_id"]: r for r in run.outcome_log.collect()}
    assert log["m1"]["status"] == "SUCCESS" and log["m1"]["error"] is None
    assert log["m2"]["status"] == "FAILED" and log["m2"]["processing_decision"] is None
    assert log["m3"]["sent_to_dlq"] and log["m3"]["duration_ms"] >= 0
    # Replaying the same batch id rewrites its rows; a new batch id finds the key stored.
    run_batch_triage(spark, msgs, cdf, store_log, None, str(tmp_path / "out"), 1, NOW)
    assert store_log.read().count() == 1
    again = run_batch_triage(spark, msgs, cdf, store_log, None, str(tmp_path / "out2"), 2, NOW)
    assert store_log.read().count() == 1
    assert {r["message_id"]: r["outcome"] for r in again.decisions().collect()}["m1"] == "duplicate"


def test_retry_redrive_and_backlog(spark):
    msgs = messages_df(
        spark,
        [("w", "{", attrs(), 0, 1), ("d", "{", attrs(), 100, 2), ("x", "{", attrs(), 0, 3)],
    )
    out = triage(msgs, contracts(spark), empty(spark, schemas.STORED_EVENTS), None)
    as_of = T0 + dt.timedelta(seconds=60)
    rr = {r["message_id"]: r for r in deadletter.retry_redrive(out, as_of).collect()}
    assert (rr["w"]["route"], rr["w"]["next_attempt"], rr["w"]["state"]) == ("retry", 2, "waiting")
    assert rr["d"]["state"] == "delayed"
    assert (rr["x"]["route"], rr["x"]["next_attempt"], rr["x"]["state"]) == ("redrive", None, "dead_lettered")
    counts = {
        r["state"]: r["messages"]
        for r in deadletter.backlog_counts(
            deadletter.retry_redrive(out, as_of), empty(spark, schemas.DEAD_LETTERS), out, as_of
        ).collect()
    }
    assert counts == {"waiting": 1, "delayed": 1, "dead_lettered": 1}


def test_persister_plug_in_reports_errors_per_delivery(spark):
    def throttled_store(rows):
        # A made-up store that throttles event ids starting with "slow" and finds "dup" stored.
        return rows.where(F.col("event_id").startswith("slow") | F.col("event_id").startswith("dup")).select(
            "message_id",
            "attempt",
            F.when(F.col("event_id").startswith("slow"), F.lit("ThrottlingException"))
            .otherwise(F.lit("ConditionalCheckFailedException")).alias("error_code"),
            F.lit("from the plug-in").alias("error_message"),
            F.col("received_at").alias("observed_at"),
        )

    msgs = messages_df(
        spark,
        [
            ("a", '{"account":"1"}', attrs(event_id="slow-1"), 0, 1),
            ("b", '{"account":"1"}', attrs(event_id="dup-1"), 0, 1),
            ("c", '{"account":"1"}', attrs(event_id="ok-1"), 0, 1),
            ("d", '{"account":1}', attrs(event_id="slow-2"), 0, 1),
        ],
    )
    out = triage(msgs, contracts(spark), empty(spark, schemas.STORED_EVENTS), throttled_store)
    got = {r["message_id"]: r["outcome"] for r in out.collect()}
    assert got == {"a": "retry", "b": "duplicate", "c": "stored", "d": "contract_violation"}
