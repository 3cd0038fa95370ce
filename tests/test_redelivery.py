import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import attrs
from tests.helpers import T0, contracts_df, empty, messages_df
from triagelake import schemas
from triagelake.plans import queries
from triagelake.plans.redelivery_job import run_until_settled
from triagelake.plans.triage_job import run_batch_triage
from triagelake.sources.tablelog import TableLog

LIMIT = '{"type": "object", "required": ["limit"], "properties": {"limit": {"type": "number", "minimum": 0}}}'
NOW = dt.datetime(2026, 3, 2)


def faults_df(spark, rows):
    return spark.createDataFrame([(m, n, code, "busy", T0) for m, n, code in rows], schemas.STORE_FAULTS)


def test_failed_deliveries_come_back_until_settled(spark, tmp_path):
    good = '{"limit": 5}'
    messages = messages_df(
        spark,
        [
            ("broken", "{", attrs(event_id="a"), 0, 1),
            ("once-busy", good, attrs(event_id="b", note=("String", "n", None, None, None)), 0, 1),
            ("always-busy", good, attrs(event_id="c"), 0, 1),
            # Its second delivery is in the batch already; only a third one is made.
            ("known-second", "{", attrs(event_id="d"), 0, 1),
            ("known-second", "{", attrs(event_id="d"), 500, 2),
            # Has the key of once-busy and is stored before that comes back.
            ("rival", good, attrs(event_id="b"), 10, 1),
            ("invalid", '{"limit": -1}', attrs(event_id="e"), 0, 1),
        ],
    )
    faults = faults_df(spark, [("once-busy", 1, "ThrottlingException")] + [("always-busy", n, "ThrottlingException") for n in (1, 2, 3)])
    store = TableLog(spark, str(tmp_path / "store"), schemas.STORED_EVENTS)
    job = (spark, messages, contracts_df(spark, [("limit.changed", LIMIT)]), store, faults, str(tmp_path / "out"), NOW)
    run = run_until_settled(*job)
    got = {
        (r.message_id, r.attempt): ((r.received_at - T0).seconds, r.returned, r.outcome, r.redeliver, r.dead_letter_route)
        for r in run.outcomes.collect()
    }
    assert got == {
        ("broken", 1): (0, False, "malformed_json", True, None),
        ("broken", 2): (30, True, "malformed_json", True, None),
        ("broken", 3): (60, True, "malformed_json", False, "redrive"),
        ("once-busy", 1): (0, False, "retry", True, None),
        ("once-busy", 2): (30, True, "duplicate", False, None),
        ("always-busy", 1): (0, False, "retry", True, None),
        ("always-busy", 2): (30, True, "retry", True, None),
        ("always-busy", 3): (60, True, "retry", False, "redrive"),
        ("known-second", 1): (0, False, "malformed_json", True, None),
        ("known-second", 2): (500, False, "malformed_json", True, None),
        ("known-second", 3): (530, True, "malformed_json", False, "redrive"),
        ("rival", 1): (10, False, "stored", False, None),
        ("invalid", 1): (0, False, "contract_violation", False, "direct"),
    }
    came_back = run.outcomes.where("message_id = 'once-busy' and attempt = 2").first()
    assert came_back.body == good and came_back.attributes["note"]["string_value"] == "n"
    assert {r.message_id: r.route for r in run.dead_letters.read().collect()} == {
        "broken": "redrive", "always-busy": "redrive", "known-second": "redrive", "invalid": "direct",
    }
    assert run.outcome_log.count() == len(got)
    assert [r.event_id for r in store.read().collect()] == ["b"]
    # A run that is repeated gives the same and stores nothing twice.
    assert run_until_settled(*job).outcomes.count() == len(got) and store.read().count() == 1


def test_an_empty_queue_is_settled(spark, tmp_path):
    store = TableLog(spark, str(tmp_path / "store"), schemas.STORED_EVENTS)
    contracts = contracts_df(spark, [("limit.changed", LIMIT)])
    run = run_until_settled(spark, empty(spark, schemas.MESSAGES), contracts, store, None, str(tmp_path / "out"), NOW)
    assert run.outcomes.count() == run.dead_letters.read().count() == store.read().count() == 0


def test_every_failed_delivery_of_the_tables_has_a_successor(spark, tables_dir):
    settled = queries.triage_until_settled(spark, tables_dir).cache()
    next_ones = settled.select("message_id", (F.col("attempt") - 1).alias("attempt"))
    assert settled.where("redeliver").join(next_ones, ["message_id", "attempt"], "left_anti").isEmpty()
    assert settled.where("returned").count() > 0
    first = queries.message_scan(spark, tables_dir).select("message_id", "attempt").distinct()
    assert settled.where("not returned").select("message_id", "attempt").exceptAll(first).isEmpty()
    assert settled.where("not returned").count() == first.count()
    assert settled.count() == settled.select("message_id", "attempt").distinct().count()


def test_a_failed_dead_letter_write_returns_its_messages(spark, tmp_path):
    (tmp_path / "occupied").write_text("a file where the table's folder should be")
    letters = TableLog(spark, os.path.join(tmp_path, "occupied", "letters"), schemas.DEAD_LETTERS)
    messages = messages_df(spark, [("invalid", '{"limit": -1}', attrs(), 0, 1), ("good", '{"limit": 1}', attrs(), 0, 1)])
    contracts = contracts_df(spark, [("limit.changed", LIMIT)])
    store = TableLog(spark, str(tmp_path / "store"), schemas.STORED_EVENTS)
    run = run_batch_triage(spark, messages, contracts, store, None, str(tmp_path / "out"), 1, NOW, letters)
    assert not run.dead_letter_written
    assert [r.message_id for r in run.retry_set.collect()] == ["invalid"]
    assert not any(r.sent_to_dlq for r in run.outcome_log.collect())
    # A mistake in the plan is not taken for a failed write.
    wrong = TableLog(spark, str(tmp_path / "letters"), schemas.STORED_EVENTS)
    with pytest.raises(AnalysisException):
        run_batch_triage(spark, messages, contracts, store, None, str(tmp_path / "out"), 1, NOW, wrong)
