from triagelake.operators import domain, graph


def test_components_of_a_chain(spark):
    # A chain a0-c0-a1-c1-...: label propagation needs several rounds to converge.
    rows = [(f"a{i}", f"c{i}") for i in range(12)] + [(f"a{i + 1}", f"c{i}") for i in range(11)]
    rows.append(("x", "y"))
    df = spark.createDataFrame(rows, "account_id string, customer_id string")
    out = {r["node"]: (r["kind"], r["component"], r["size"]) for r in graph.account_link_components(df).collect()}
    assert out["customer:c11"] == ("customer", "account:a0", 24)
    assert out["account:x"] == ("account", "account:x", 2)
    assert len(out) == 26


def test_top_accounts_ties_by_account_id(spark):
    tx = spark.createDataFrame(
        [("t", f"acc{i:02d}", 10.0) for i in range(12)] + [("t", "acc99", 50.0), ("u", "z", None)],
        "client_id string, account_id string, amount double",
    )
    got = [(r["rank"], r["account_id"]) for r in domain.top_accounts_by_volume(tx).orderBy("rank").collect()]
    assert got[:3] == [(1, "acc99"), (2, "acc00"), (3, "acc01")]
    assert len(got) == 10


def test_card_expiry_and_risk_bands(spark):
    cards = spark.createDataFrame(
        [("t", "CREDIT", True, "12/30"), ("t", "CREDIT", True, "13/30"), ("t", "CREDIT", True, None)],
        "client_id string, card_type string, is_virtual boolean, expiration_date string",
    )
    row = domain.card_issuance_by_type(cards).first()
    assert (row["cards"], row["bad_expiry"]) == (3, 2)
    credit = spark.createDataFrame(
        [("t", "MORTGAGE", 999, 100.0), ("t", "MORTGAGE", 900, None), ("t", "MORTGAGE", 1000, 50.0)],
        "client_id string, product_type string, risk_score bigint, approved_limit double",
    )
    bands = {r["band"]: (r["approvals"], r["total_limit"], r["avg_limit"]) for r in domain.credit_risk_bands(credit).collect()}
    assert bands == {900: (2, 100.0, 100.0), 1000: (1, 50.0, 50.0)}
