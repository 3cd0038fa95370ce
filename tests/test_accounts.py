"""Account books on small made-up transactions, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from triagelake.operators import accounts

LIVE = "event_type string, client_id string, payload string"
T = [dt.datetime(2026, 3, day) for day in range(1, 9)]


def test_ledger_carries_exact_balances_forward(spark):
    def tx(amount, day, kind="CREDIT", account="a"):
        text = '{"account_id": "%s", "amount": %s, "transaction_type": "%s", "timestamp": "2026-03-0%dT23:59:59Z"}'
        return ("TRANSACTION_AUTHORIZED", "t", text % (account, amount, kind, day))

    rows = [tx("0.005", 1), tx("10.10", 1), tx("20.2", 3, "DEBIT"), tx("1e2", 4), tx("5", 4, "REFUND"), tx('"5"', 4)]
    rows += [tx("1", 1, account="b"), tx("1" * 37, 1, account="c"), ("ACCOUNT_CREATED", "t", "{}")]
    found = accounts.account_ledger(spark.createDataFrame(rows, LIVE)).orderBy("account_id", "day").collect()
    assert [(r[1], r[2].day, *map(str, r[3:])) for r in found] == [
        ("a", 1, "0.00", "10.11", "0.00", "10.11"),
        ("a", 3, "10.11", "0.00", "20.20", "-10.09"),
        ("a", 4, "-10.09", "100.00", "0.00", "89.91"),
        ("b", 1, "0.00", "1.00", "0.00", "1.00"),
    ]
    assert isinstance(found[0]["credits"], Decimal)


def test_life_audit_names_the_first_finding(spark):
    opened = spark.createDataFrame(
        [("t", "a", T[1]), ("u", "a", T[5]), (None, "n", None), ("t", "x", T[0])],
        "client_id string, account_id string, created_at timestamp",
    )
    closed = spark.createDataFrame(
        [("a", T[3]), ("a", T[4]), ("a", T[5]), ("x", None), ("other", T[0])], "account_id string, closed_at timestamp"
    )
    cases = [
        ("t", "none", T[1], "never_opened"), ("t", "a", T[0], "before_opening"), ("t", "a", T[1], None),
        ("u", "a", T[2], "other_tenant"), ("t", "a", T[3], "after_closing"), ("t", "a", T[4], "after_closing"),
        ("t", "a", T[5], None), ("u", "a", T[5], None), (None, "n", T[0], None), ("t", "n", T[0], "other_tenant"),
        ("t", "x", T[7], None), ("t", "other", T[7], "never_opened"), ("t", None, T[0], None),
    ]
    rows = [(str(i), "e", client, account, at) for i, (client, account, at, _) in enumerate(cases)]
    tx = spark.createDataFrame(rows, "id string, event_id string, client_id string, account_id string, authorized_at timestamp")
    found = {int(r["id"]): r["finding"] for r in accounts.account_life_audit(tx, opened, closed).collect()}
    assert found == {i: case[3] for i, case in enumerate(cases) if case[3]}
