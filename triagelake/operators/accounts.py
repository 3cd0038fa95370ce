"""Account books over the live silver state: a daily ledger and an audit of account lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.functions.text import rfc3339_timestamp

MONEY = "decimal(38,2)"
ACCOUNT = ["client_id", "account_id"]
#: In seconds since 1970, long before any time that an event can carry.
BEFORE_ALL_TIME = -(10**11)


def account_ledger(live: DataFrame) -> DataFrame:
    """Credits, debits and balances per account and day with a transaction.

    Amounts are the exact decimals of the payload, rounded to cents with halves
    away from zero.  Transactions are summed by day before the running balance,
    so its window holds one row for each day of an account.
    """
    payload = live.where(F.col("event_type") == "TRANSACTION_AUTHORIZED").select(
        "client_id", jf.strict_parse(F.col("payload")).alias("p")
    )
    amount = jf.member(F.col("p"), "amount")
    booked = payload.select(
        "client_id",
        jf.string_member(F.col("p"), "account_id").alias("account_id"),
        F.to_date(rfc3339_timestamp(jf.string_member(F.col("p"), "timestamp"))).alias("day"),
        jf.string_member(F.col("p"), "transaction_type").alias("type"),
        F.when(jf.value_kind(amount) == "number", F.try_variant_get(amount, "$", MONEY)).alias("amount"),
    ).where("account_id is not null and day is not null and amount is not null and type in ('CREDIT', 'DEBIT')")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0)).cast(MONEY)

    days = booked.groupBy(*ACCOUNT, "day").agg(total("CREDIT").alias("credits"), total("DEBIT").alias("debits"))
    change = F.col("credits") - F.col("debits")
    closing = F.sum(change).over(Window.partitionBy(*ACCOUNT).orderBy("day")).cast(MONEY)
    return days.withColumn("closing_balance", closing).select(
        *ACCOUNT, "day", (F.col("closing_balance") - change).cast(MONEY).alias("opening_balance"),
        "credits", "debits", "closing_balance",
    )


def account_life_audit(transactions: DataFrame, accounts: DataFrame, closings: DataFrame) -> DataFrame:
    """Transactions on accounts that were not open at the time, with the first finding that applies.

    ``closings`` has ``account_id, closed_at``.  Openings and closings become
    spans of time in which an account was closed; these do not overlap, so a
    transaction meets at most one of them.
    """
    opened = accounts.where("account_id is not null").select(
        F.col("account_id").alias("account"), F.col("client_id").alias("owner"),
        F.coalesce("created_at", F.timestamp_seconds(F.lit(BEFORE_ALL_TIME))).alias("at"),
    )
    closed = closings.where("account_id is not null and closed_at is not null").select(
        F.col("account_id").alias("account"), F.col("closed_at").alias("at")
    )
    # Opened and closed at one instant, an account is open.
    turns = opened.select("account", "at", F.lit(True).alias("open")).unionByName(
        closed.withColumn("open", F.lit(False))
    ).groupBy("account", "at").agg(F.max("open").alias("open"))
    until = F.lead("at").over(Window.partitionBy("account").orderBy("at"))
    shut = turns.withColumn("until", until).where(~F.col("open")).select("account", F.col("at").alias("since"), "until")
    first = opened.groupBy("account").agg(F.min("at").alias("first_opened"))
    first_by_owner = opened.groupBy("account", "owner").agg(F.min("at").alias("first_owned"))

    tx = transactions.where("account_id is not null and authorized_at is not null").select(
        "id", "event_id", "client_id", "account_id", "authorized_at"
    )
    at = F.col("authorized_at")
    judged = (
        tx.join(first, tx["account_id"] == first["account"], "left").drop("account")
        .join(
            first_by_owner,
            (tx["account_id"] == first_by_owner["account"]) & tx["client_id"].eqNullSafe(first_by_owner["owner"]),
            "left",
        ).drop("account")
        .join(
            shut,
            (tx["account_id"] == shut["account"]) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until"))),
            "left",
        )
    )
    finding = (
        F.when(F.col("first_opened").isNull(), "never_opened")
        .when(F.col("first_opened") > at, "before_opening")
        .when(F.col("since").isNotNull(), "after_closing")
        .when(F.col("first_owned").isNull() | (F.col("first_owned") > at), "other_tenant")
    )
    return judged.select(*tx.columns, finding.alias("finding")).where("finding is not null")
