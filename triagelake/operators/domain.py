"""Typed business tables and reports over the live silver state.

Payloads are parsed as JSON without coercion: a field is null when absent,
JSON null, of another JSON kind, or (for times) not RFC 3339.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.functions.text import is_calendar_date, rfc3339_timestamp

KEY = ["id", "event_id"]


def _typed(live: DataFrame, event_type: str, fields: dict) -> DataFrame:
    rows = live.where(F.col("event_type") == event_type).withColumn("__p", jf.strict_parse(F.col("payload")))
    return rows.select(*KEY, "client_id", *[expr(F.col("__p")).alias(name) for name, expr in fields.items()])


def _s(name):
    return lambda p: jf.string_member(p, name)


def _time(name):
    return lambda p: rfc3339_timestamp(jf.string_member(p, name))


def typed_transactions(live: DataFrame) -> DataFrame:
    return _typed(
        live,
        "TRANSACTION_AUTHORIZED",
        {
            "transaction_id": _s("transaction_id"),
            "account_id": _s("account_id"),
            "amount": lambda p: jf.number_member(p, "amount"),
            "transaction_type": _s("transaction_type"),
            "method": _s("method"),
            "authorized_at": _time("timestamp"),
            "merchant_name": _s("merchant_name"),
        },
    )


def typed_accounts(live: DataFrame) -> DataFrame:
    return _typed(
        live,
        "ACCOUNT_CREATED",
        {
            "account_id": _s("account_id"),
            "customer_id": _s("customer_id"),
            "account_type": _s("account_type"),
            "currency": _s("currency"),
            "created_at": _time("created_at"),
        },
    )


def typed_cards(live: DataFrame) -> DataFrame:
    return _typed(
        live,
        "CARD_ISSUED",
        {
            "card_id": _s("card_id"),
            "account_id": _s("account_id"),
            "card_type": _s("card_type"),
            "last_four_digits": _s("last_four_digits"),
            "expiration_date": _s("expiration_date"),
            "is_virtual": lambda p: jf.boolean_member(p, "is_virtual"),
        },
    )


def _date(name):
    def build(p):
        text = jf.string_member(p, name)
        return F.when(is_calendar_date(text), F.try_to_date(text, "yyyy-MM-dd"))

    return build


def typed_credit_analyses(live: DataFrame) -> DataFrame:
    return _typed(
        live,
        "CREDIT_ANALYSIS_APPROVED",
        {
            "analysis_id": _s("analysis_id"),
            "customer_id": _s("customer_id"),
            "product_type": _s("product_type"),
            "approved_limit": lambda p: jf.number_member(p, "approved_limit"),
            "risk_score": lambda p: jf.integer_member(p, "risk_score"),
            "valid_until": _date("valid_until"),
        },
    )


def closed_accounts(live: DataFrame) -> DataFrame:
    rows = live.where(F.col("event_type") == "ACCOUNT_CLOSED").withColumn("__p", jf.strict_parse(F.col("payload")))
    return rows.select(
        "client_id", jf.string_member(F.col("__p"), "account_id").alias("account_id"), _time("closed_at")(F.col("__p")).alias("closed_at")
    )


def daily_transaction_totals(tx: DataFrame) -> DataFrame:
    rows = tx.where(F.col("amount").isNotNull() & F.col("authorized_at").isNotNull())
    return rows.groupBy("client_id", F.to_date("authorized_at").alias("day"), "method", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def account_activity_summary(tx: DataFrame, accounts: DataFrame, cards: DataFrame, closed: DataFrame) -> DataFrame:
    """One line per (client_id, account_id) seen in any account-bearing event.

    The four sources are unioned into one narrow activity stream and reduced
    by a single aggregation, instead of joining four aggregates.
    """
    zero = F.lit(0).cast("bigint")
    z = F.lit(0.0)
    f = F.lit(False)

    def stream(df, opened=f, credits=zero, debits=zero, camt=z, damt=z, cards_n=zero, closed_f=f):
        return df.where(F.col("account_id").isNotNull()).select(
            "client_id",
            "account_id",
            opened.alias("opened"),
            credits.alias("credits"),
            debits.alias("debits"),
            camt.alias("credit_amount"),
            damt.alias("debit_amount"),
            cards_n.alias("cards"),
            closed_f.alias("closed"),
        )

    credit = F.col("transaction_type") == "CREDIT"
    debit = F.col("transaction_type") == "DEBIT"
    one = F.lit(1).cast("bigint")
    activity = (
        stream(
            tx,
            credits=F.when(credit, one).otherwise(zero),
            debits=F.when(debit, one).otherwise(zero),
            camt=F.when(credit, F.coalesce(F.col("amount"), z)).otherwise(z),
            damt=F.when(debit, F.coalesce(F.col("amount"), z)).otherwise(z),
        )
        .unionByName(stream(accounts, opened=F.lit(True)))
        .unionByName(stream(cards, cards_n=one))
        .unionByName(stream(closed, closed_f=F.lit(True)))
    )
    return activity.groupBy("client_id", "account_id").agg(
        F.bool_or("opened").alias("opened"),
        F.sum("credits").alias("credits"),
        F.sum("debits").alias("debits"),
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("debit_amount").alias("debit_amount"),
        F.sum("cards").alias("cards"),
        F.bool_or("closed").alias("closed"),
    )


def top_accounts_by_volume(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest volume per tenant (a top-k report)."""
    per_account = (
        tx.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("client_id", "account_id")
        .agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("transactions"))
    )
    w = Window.partitionBy("client_id").orderBy(F.col("volume").desc(), F.col("account_id").asc())
    ranked = per_account.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("client_id", "rank", "account_id", "volume", "transactions")


EXPIRY_RE = r"^(0[1-9]|1[0-2])/[0-9]{2}\z"


def card_issuance_by_type(cards: DataFrame) -> DataFrame:
    bad = ~F.coalesce(F.col("expiration_date").rlike(EXPIRY_RE), F.lit(False))
    return cards.groupBy("client_id", "card_type", "is_virtual").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(bad).alias("bad_expiry")
    )


def credit_risk_bands(credit: DataFrame) -> DataFrame:
    rows = credit.where(F.col("risk_score").isNotNull())
    band = (F.floor(F.col("risk_score") / 100) * 100).cast("bigint")
    agg = rows.groupBy("client_id", "product_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("approvals"),
        F.sum("approved_limit").alias("total_limit"),
        F.count("approved_limit").alias("__n"),
    )
    return agg.select(
        "client_id",
        "product_type",
        "band",
        "approvals",
        "total_limit",
        F.when(F.col("__n") > 0, F.col("total_limit") / F.col("__n")).alias("avg_limit"),
    )


def pix_key_directory(live: DataFrame) -> DataFrame:
    rows = live.where(F.col("event_type") == "PIX_KEY_REGISTERED").withColumn("__p", jf.strict_parse(F.col("payload")))
    keys = rows.select(
        "client_id",
        jf.string_member(F.col("__p"), "account_id").alias("account_id"),
        jf.string_member(F.col("__p"), "key_type").alias("key_type"),
        jf.string_member(F.col("__p"), "key_value").alias("key_value"),
        "event_timestamp",
    ).where(F.col("account_id").isNotNull() & F.col("key_type").isNotNull() & F.col("key_value").isNotNull())
    agg = keys.groupBy("client_id", "key_type", "key_value").agg(
        F.max_by(F.struct("account_id", "event_timestamp"), F.struct("event_timestamp", "account_id")).alias("w"),
        F.count(F.lit(1)).alias("registrations"),
    )
    return agg.select(
        "client_id",
        "key_type",
        "key_value",
        F.col("w.account_id").alias("account_id"),
        F.col("w.event_timestamp").alias("registered_ms"),
        "registrations",
    )
