"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

Each reads the pipeline's tables from ``tables_dir`` and runs its operator or
job over the whole tables.  Jobs that write (the store, dead letters, silver)
write under a fresh folder in the shared checkpoint folder.  Clocks that a job
takes as a parameter default to the values below, so results repeat.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import accounts, audit, deadletter, domain, graph, refreshes, silver as sv, store, trace
from triagelake.operators import triage as tr
from triagelake.operators import changes as ch
from triagelake.operators.contracts import ContractSet, registry_check, seed_registry
from triagelake.plans import lake_job, redelivery_job, triage_job
from triagelake.plans.lake_cycle import LakeCycle
from triagelake.plans.offboarding import offboard
from triagelake.session import configure, staged, work_root
from triagelake.sources import messages as msg
from triagelake.sources import raw_zone as rz
from triagelake.sources import silver_table as st
from triagelake.sources.tablelog import TableLog
from triagelake.sources.tables import read_table

# Default clocks: processing time just after the data's 30 days, and a
# mid-month moment for point-in-time views.
DEFAULT_NOW = dt.datetime(2026, 4, 1, 0, 0, 0)
DEFAULT_AS_OF_MS = int(dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
DEFAULT_RETENTION_AS_OF = dt.date(2026, 4, 1)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _contracts(spark, tables_dir) -> ContractSet:
    return ContractSet.from_registry(_t(spark, tables_dir, "contracts"))


def _outcomes(spark, tables_dir) -> DataFrame:
    return tr.triage(
        _t(spark, tables_dir, "messages"),
        _contracts(spark, tables_dir),
        _t(spark, tables_dir, "stored_events"),
        _t(spark, tables_dir, "store_faults"),
    )


def _checked_lean(spark, tables_dir) -> DataFrame:
    """Well-formed deliveries of registered types with violations, without per-rule rows."""
    d = tr.validated_deliveries(_t(spark, tables_dir, "messages"), _contracts(spark, tables_dir))
    return d.where(F.col("well_formed") & F.col("has_contract"))


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# --- triage -----------------------------------------------------------------


def batch_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    root = work_root(spark, "batch_triage")
    event_store = TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, _t(spark, tables_dir, "stored_events"))
    run = triage_job.run_batch_triage(
        spark,
        _t(spark, tables_dir, "messages"),
        _t(spark, tables_dir, "contracts"),
        event_store,
        _t(spark, tables_dir, "store_faults"),
        root,
        batch_id=1,
        now=DEFAULT_NOW,
    )
    return run.decisions()


def triage_until_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery until none is due again, those that came back among them."""
    configure(spark)
    root = work_root(spark, "triage_until_settled")
    run = redelivery_job.run_until_settled(
        spark,
        _t(spark, tables_dir, "messages"),
        _t(spark, tables_dir, "contracts"),
        TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, _t(spark, tables_dir, "stored_events")),
        _t(spark, tables_dir, "store_faults"),
        root,
        DEFAULT_NOW,
    )
    return run.outcomes.select(
        "message_id", "attempt", "received_at", "returned", "outcome", "decision", "redeliver", "dead_letter_route"
    )


def triage_decision(spark, tables_dir):
    return _outcomes(spark, tables_dir).select(*tr.TRIAGE_COLUMNS)


def retry_set(spark, tables_dir):
    return audit.retry_set(_outcomes(spark, tables_dir))


def outcome_log(spark, tables_dir):
    return staged(audit.outcome_log(_outcomes(spark, tables_dir)), "outcome_log")


def delivery_latency(spark, tables_dir):
    return audit.delivery_latency(_outcomes(spark, tables_dir), _t(spark, tables_dir, "delivery_spans"))


def triage_concurrency(spark, tables_dir):
    return audit.triage_concurrency(_t(spark, tables_dir, "delivery_spans"))


def event_trace(spark, tables_dir):
    return trace.event_trace(
        _outcomes(spark, tables_dir), _t(spark, tables_dir, "stored_events"), _t(spark, tables_dir, "dead_letters"),
        sv.latest_state(_flat(spark, tables_dir)),
    )


def triage_metrics(spark, tables_dir):
    return audit.triage_metrics(_outcomes(spark, tables_dir))


def rejection_summary_by_tenant(spark, tables_dir):
    return audit.rejection_summary_by_tenant(_outcomes(spark, tables_dir))


def tenant_daily_volume(spark, tables_dir):
    return audit.tenant_daily_volume(_outcomes(spark, tables_dir))


def redelivery_profile(spark, tables_dir):
    return audit.redelivery_profile(_outcomes(spark, tables_dir))


def dead_letter_write(spark, tables_dir):
    configure(spark)
    root = work_root(spark, "dead_letter_write")
    letters = TableLog(spark, f"{root}/dead_letters", schemas.DEAD_LETTERS)
    rows = deadletter.dead_letter_rows(_outcomes(spark, tables_dir)).withColumn(
        "dead_lettered_at", store.ts_literal(DEFAULT_NOW)
    )
    letters.write_batch(rows, 1)
    return letters.read().select(
        "message_id", "attempt", "received_at", "body", "attributes", "reason", "route"
    )


def retry_redrive(spark, tables_dir):
    """Write the retry table, and add deliveries past their last attempt to the dead letters."""
    outcomes = _outcomes(spark, tables_dir)
    letters = TableLog(
        spark, f"{work_root(spark, 'retry_redrive')}/dead_letters", schemas.DEAD_LETTERS, _t(spark, tables_dir, "dead_letters")
    )
    redriven = deadletter.dead_letter_rows(outcomes).where("route = 'redrive'")
    letters.write_batch(redriven.withColumn("dead_lettered_at", store.ts_literal(DEFAULT_NOW)), 1)
    return staged(deadletter.retry_redrive(outcomes, DEFAULT_NOW), "retries")


def backlog_counts(spark, tables_dir):
    outcomes = _outcomes(spark, tables_dir)
    retries = deadletter.retry_redrive(outcomes, DEFAULT_NOW)
    return deadletter.backlog_counts(retries, _t(spark, tables_dir, "dead_letters"), outcomes, DEFAULT_NOW)


def stored_event_row(spark, tables_dir):
    return store.stored_event_row(_outcomes(spark, tables_dir), DEFAULT_NOW)


def event_store_write(spark, tables_dir):
    configure(spark)
    root = work_root(spark, "event_store_write")
    event_store = TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, _t(spark, tables_dir, "stored_events"))
    outcomes = tr.triage(
        _t(spark, tables_dir, "messages"), _contracts(spark, tables_dir), event_store.read(exclude_batch=1),
        _t(spark, tables_dir, "store_faults"),
    )
    event_store.write_batch(store.stored_event_row(outcomes, DEFAULT_NOW), 1)
    return event_store.read()


def default_passthrough(spark, tables_dir):
    return store.default_passthrough(_outcomes(spark, tables_dir))


def key_collision_audit(spark, tables_dir):
    rows = _t(spark, tables_dir, "stored_events").select("id", "client_id", "event_id").unionByName(
        store.stored_event_row(_outcomes(spark, tables_dir), DEFAULT_NOW).select("id", "client_id", "event_id")
    )
    return store.key_collision_audit(rows)


def first_write_wins(spark, tables_dir):
    return tr.first_write_wins(_t(spark, tables_dir, "messages"), _contracts(spark, tables_dir))


def new_events_only(spark, tables_dir):
    return tr.new_events_only(
        _t(spark, tables_dir, "messages"), _contracts(spark, tables_dir), _t(spark, tables_dir, "stored_events")
    )


def conflicting_duplicates(spark, tables_dir):
    return tr.conflicting_duplicates(
        _t(spark, tables_dir, "messages"), _contracts(spark, tables_dir), _t(spark, tables_dir, "stored_events")
    )


def sink_error_classify(spark, tables_dir):
    return tr.sink_error_classify(_t(spark, tables_dir, "store_faults"))


def store_error_summary(spark, tables_dir):
    return audit.store_error_summary(tr.classify_store_errors(_t(spark, tables_dir, "store_faults")))


# --- messages and contracts ---------------------------------------------------


def message_scan(spark, tables_dir):
    return msg.message_scan(_t(spark, tables_dir, "messages"))


def envelope_extract(spark, tables_dir):
    return msg.envelope_extract(_t(spark, tables_dir, "messages"))


def contract_registry_check(spark, tables_dir):
    return registry_check(_t(spark, tables_dir, "contracts"))


def contract_seed(spark, tables_dir):
    configure(spark)
    seeded = seed_registry(_t(spark, tables_dir, "contracts"), _t(spark, tables_dir, "contract_uploads"))
    path = f"{work_root(spark, 'contract_seed')}/contracts"
    seeded.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.CONTRACTS).parquet(path)


# --- dead letters ------------------------------------------------------------


def dead_letter_peek(spark, tables_dir):
    return deadletter.dead_letter_peek(_t(spark, tables_dir, "dead_letters"))


def dead_letter_reason_summary(spark, tables_dir):
    return deadletter.dead_letter_reason_summary(_t(spark, tables_dir, "dead_letters"))


def dead_letter_replay(spark, tables_dir):
    from triagelake.plans.replay_job import run_dead_letter_replay

    configure(spark)
    root = work_root(spark, "dead_letter_replay")
    event_store = TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, _t(spark, tables_dir, "stored_events"))
    return run_dead_letter_replay(
        spark, _t(spark, tables_dir, "dead_letters"), _t(spark, tables_dir, "contracts"), event_store, root, 1,
        DEFAULT_NOW,
    ).replayed


# --- lake ----------------------------------------------------------------------


def _changes(spark, tables_dir):
    return ch.parsed_changes(_t(spark, tables_dir, "raw_changes"))


def _flat(spark, tables_dir):
    return ch.change_flatten(_changes(spark, tables_dir))


def _live(spark, tables_dir):
    return sv.drop_deletes(sv.latest_state(_flat(spark, tables_dir)))


def raw_zone_scan(spark, tables_dir):
    return rz.raw_zone_scan(_t(spark, tables_dir, "raw_changes"))


def split_concatenated_json(spark, tables_dir):
    return ch.split_concatenated_json(_t(spark, tables_dir, "raw_changes"))


def change_json_parse(spark, tables_dir):
    parsed = ch.change_json_parse(ch.split_concatenated_json(_t(spark, tables_dir, "raw_changes")))
    cols = ["event_name", "creation_ms", "has_keys", "has_new_image", "has_old_image"]
    return parsed.select(
        "path", "line_no", "seq", "parsed", *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in cols]
    )


def raw_quarantine(spark, tables_dir):
    return lake_job.write_quarantine(_changes(spark, tables_dir), work_root(spark, "quarantine"))


def change_flatten(spark, tables_dir):
    return _flat(spark, tables_dir).drop("record")


def latest_state(spark, tables_dir):
    return sv.latest_state(_flat(spark, tables_dir))


def drop_deletes(spark, tables_dir):
    return _live(spark, tables_dir)


def silver_time_columns(spark, tables_dir):
    rows = sv.silver_time_columns(_live(spark, tables_dir), DEFAULT_NOW)
    return rows.select("id", "event_id", "event_timestamp", "event_date", "year", "month", "day", "processed_at")


def silver_as_of(spark, tables_dir):
    return sv.silver_as_of(_flat(spark, tables_dir), DEFAULT_AS_OF_MS)


def key_change_history(spark, tables_dir):
    return sv.key_change_history(_flat(spark, tables_dir))


def change_gap_audit(spark, tables_dir):
    return sv.change_gap_audit(_flat(spark, tables_dir))


def silver_store_reconcile(spark, tables_dir):
    return sv.silver_store_reconcile(_t(spark, tables_dir, "stored_events"), _live(spark, tables_dir))


def _lake_run(spark, tables_dir, name):
    configure(spark)
    root = work_root(spark, name)
    table = _table_name("silver")
    run = lake_job.run_raw_to_silver(
        spark, _t(spark, tables_dir, "raw_changes"), f"{root}/work", table, f"{root}/silver", DEFAULT_NOW
    )
    return run, table


def raw_to_silver(spark, tables_dir):
    run, _ = _lake_run(spark, tables_dir, "raw_to_silver")
    return run.silver


def tenant_offboarding(spark: SparkSession, tables_dir: str, client_id: str | None = None) -> DataFrame:
    """Rows removed and kept in each layer when a tenant leaves, by default the one with the most stored events."""
    configure(spark)
    root, table = work_root(spark, "tenant_offboarding"), _table_name("silver")
    events, lines = _t(spark, tables_dir, "stored_events"), _t(spark, tables_dir, "raw_changes")
    if client_id is None:
        largest = events.where("client_id != ''").groupBy("client_id").count().orderBy(F.desc("count"), "client_id").first()
        client_id = largest.client_id if largest else "nobody"
    lake_job.run_raw_to_silver(spark, lines, f"{root}/lake", table, f"{root}/silver", DEFAULT_NOW)
    return offboard(spark, client_id, events, _t(spark, tables_dir, "dead_letters"), lines, f"{root}/silver", table, f"{root}/left")


def silver_refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of silver that each refresh rewrote or cleared, over the raw zone and what was filled in later."""
    lines = _t(spark, tables_dir, "raw_changes").unionByName(_t(spark, tables_dir, "backfill_changes"))
    flat = staged(ch.change_flatten(ch.parsed_changes(lines)).drop("record"), "changes")
    return refreshes.write_refresh_history(
        refreshes.silver_refresh_history(lines, flat), f"{work_root(spark, 'silver_refresh_history')}/history"
    )


def lake_cycle(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Silver after the lake has run day by day, with raw folders kept for ``days`` days only."""
    configure(spark)
    lake = LakeCycle(spark, work_root(spark, "lake_cycle"), _table_name("lake"), days)
    lake.run(_t(spark, tables_dir, "raw_changes"))
    return lake.silver_with_origin().select(
        "id", "event_id", "client_id", "event_type", "payload", "event_name", "event_timestamp", "in_raw"
    )


def layer_counts(spark, tables_dir):
    run, _ = _lake_run(spark, tables_dir, "layer_counts")
    return lake_job.layer_counts_frame(spark, run.counts)


def silver_register(spark, tables_dir):
    _, table = _lake_run(spark, tables_dir, "silver_register")
    return st.partition_counts(spark, table)


def silver_sql(spark, tables_dir):
    _, table = _lake_run(spark, tables_dir, "silver_sql")
    return st.silver_sql_example(spark, table)


def silver_daily_tenant_counts(spark, tables_dir):
    rows = sv.silver_rows(_flat(spark, tables_dir), DEFAULT_NOW)
    return sv.silver_daily_tenant_counts(rows)


def raw_retention(spark, tables_dir):
    """Expire old landing days in a copy of the raw zone; the given lines stay."""
    lines = _t(spark, tables_dir, "raw_changes")
    root, table = work_root(spark, "raw_zone"), _table_name("raw_zone")
    rz.copy_lines(lines, root)
    rz.register_raw_zone(spark, table, f"{root}/{rz.RAW_FOLDER}")
    rz.expire_raw_days(spark, table, lines, DEFAULT_RETENTION_AS_OF)
    return rz.raw_retention(lines, DEFAULT_RETENTION_AS_OF)


def typed_transactions(spark, tables_dir):
    return domain.typed_transactions(_live(spark, tables_dir))


def typed_accounts(spark, tables_dir):
    return domain.typed_accounts(_live(spark, tables_dir))


def typed_cards(spark, tables_dir):
    return domain.typed_cards(_live(spark, tables_dir))


def typed_credit_analyses(spark, tables_dir):
    return domain.typed_credit_analyses(_live(spark, tables_dir))


def daily_transaction_totals(spark, tables_dir):
    return domain.daily_transaction_totals(domain.typed_transactions(_live(spark, tables_dir)))


def account_activity_summary(spark, tables_dir):
    live = _live(spark, tables_dir)
    return domain.account_activity_summary(
        domain.typed_transactions(live), domain.typed_accounts(live), domain.typed_cards(live),
        domain.closed_accounts(live),
    )


def top_accounts_by_volume(spark, tables_dir):
    return domain.top_accounts_by_volume(domain.typed_transactions(_live(spark, tables_dir)))


def card_issuance_by_type(spark, tables_dir):
    return domain.card_issuance_by_type(domain.typed_cards(_live(spark, tables_dir)))


def credit_risk_bands(spark, tables_dir):
    return domain.credit_risk_bands(domain.typed_credit_analyses(_live(spark, tables_dir)))


def pix_key_directory(spark, tables_dir):
    return domain.pix_key_directory(_live(spark, tables_dir))


def account_ledger(spark, tables_dir):
    return accounts.account_ledger(_live(spark, tables_dir))


def account_life_audit(spark, tables_dir):
    live = _live(spark, tables_dir)
    return accounts.account_life_audit(
        domain.typed_transactions(live), domain.typed_accounts(live), domain.closed_accounts(live)
    )


def account_link_components(spark, tables_dir):
    return graph.account_link_components(domain.typed_accounts(_live(spark, tables_dir)))


def end_to_end_refresh(spark, tables_dir):
    from triagelake.plans.refresh_job import run_end_to_end_refresh

    configure(spark)
    root = work_root(spark, "end_to_end_refresh")
    return run_end_to_end_refresh(
        spark,
        messages=_t(spark, tables_dir, "messages"),
        contracts=_t(spark, tables_dir, "contracts"),
        stored_events=_t(spark, tables_dir, "stored_events"),
        store_faults=_t(spark, tables_dir, "store_faults"),
        raw_lines=_t(spark, tables_dir, "raw_changes"),
        root=root,
        silver_table=_table_name("silver"),
        now=DEFAULT_NOW,
    )
