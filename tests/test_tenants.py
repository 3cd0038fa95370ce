import pytest
from pyspark.sql import functions as F

from tests.test_lake import DAY1, DAY2, NOW, lines_df, record
from triagelake import schemas
from triagelake.operators import silver as sv
from triagelake.plans.lake_job import run_raw_to_silver
from triagelake.plans.offboarding import offboard, owned_records, remaining_lines
from triagelake.sources import silver_table as st
from triagelake.sources.tables import read_table
from triagelake.streaming.silver_stream import read_raw_line_stream
from triagelake.streaming.tenant_feed import read_tenant_feed, run_tenant_feed, tenant_changes


def test_feed_delivers_each_change_once_to_its_tenant(spark, tmp_path):
    a, b, spaced = record("INSERT", "a#1", DAY1), record("REMOVE", "b#1", DAY1, old_image=True), record("INSERT", "A /x #1", DAY2)
    nobody = [record("INSERT", "#1", DAY1), record("REMOVE", "a#2", DAY1), "{", "{}"]
    source, root = str(tmp_path / "in"), str(tmp_path / "feed")

    def land(values, day):
        lines_df(spark, values, day).coalesce(1).write.mode("append").parquet(source)
        run_tenant_feed(read_raw_line_stream(spark, source, 1), root)

    land([a + b, *nobody, a], "2026/03/01")
    land([b, spaced + a], "2026/03/02")
    found = read_tenant_feed(spark, root).collect()
    assert sorted((r.client_id, r.record) for r in found) == sorted([("a", a), ("b", b), ("A /x ", spaced)])
    assert [r.record for r in read_tenant_feed(spark, root, "A /x ").collect()] == [spaced]
    # Each tenant's folder holds its own records only, also when all come at once.
    for folder in (tmp_path / "feed" / "tenants").glob("tenant=*"):
        assert spark.read.parquet(str(folder)).select("client_id").distinct().count() == 1
    at_once = tenant_changes(spark.read.schema(schemas.RAW_LINES).parquet(source))
    assert sorted(at_once.collect()) == sorted(found)


def test_feed_writes_few_files(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "feed")
    records = [record("INSERT", f"tenant-{tenant}#{n}", DAY1) for tenant in range(20) for n in range(10)]
    lines_df(spark, records, "2026/03/01").write.parquet(source)
    run_tenant_feed(read_raw_line_stream(spark, source), root)
    assert read_tenant_feed(spark, root).count() == 200
    # One for each tenant, and one more wherever a task ends within a tenant.
    assert len([*(tmp_path / "feed" / "tenants").rglob("*.parquet")]) < 20 + int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("folder", ["sf0.001", "made-up"])
def test_an_offboarded_tenant_leaves_every_layer(spark, tmp_path, tables_dir, folder):
    if folder == "made-up":
        gone, kept = record("INSERT", "gone#1", DAY1), record("INSERT", "kept#1", DAY2)
        values = [gone + kept + record("REMOVE", "gone#2", DAY1), gone, "  ", '{"cut": "gone', '{"cut": "other', kept + "\n"]
        lines, tenant = lines_df(spark, values), "gone"
        letter = {"string": ("String", "gone", None, None, None), "binary": ("Binary", None, b"gone", None, None), "other": ("String", "Gone", None, None, None)}
        letters = spark.createDataFrame([(m, "", {"client_id": v}, NOW, 1, None, None, NOW) for m, v in letter.items()], "message_id string, body string, attributes " + schemas.ATTRIBUTES.simpleString() + ", received_at timestamp, attempt int, reason string, route string, dead_lettered_at timestamp")
        events = spark.createDataFrame([(f"{c}#1", c, "1", "T", "{}", "") for c in ("gone", "kept", "gone ")], schemas.STORED_EVENTS)
    else:
        lines, letters, events = (read_table(spark, tables_dir, name) for name in ("raw_changes", "dead_letters", "stored_events"))
        tenant = events.where("client_id != ''").groupBy("client_id").count().orderBy(F.desc("count")).first().client_id
    name = f"offboarding_{len(folder)}"
    silver, out = str(tmp_path / "silver"), str(tmp_path / "out")
    run_raw_to_silver(spark, lines, str(tmp_path / "lake"), name, silver, NOW)
    report = {r.layer: (r.removed, r.kept) for r in offboard(spark, tenant, events, letters, lines, silver, name, out).collect()}
    if folder == "made-up":
        assert report == {"event_store": (1, 2), "dead_letters": (2, 1), "raw_zone": (4, 3), "silver": (1, 1)}
        left = {r.line_no: r.value for r in spark.read.parquet(f"{out}/raw_zone").collect()}
        assert left == {1: kept, 3: "  ", 5: '{"cut": "other', 6: kept + "\n"}
    assert all(removed > 0 for removed, _ in report.values())
    # Silver built from what is left of the raw zone is what is left of silver, in the catalog too.
    rest = spark.read.schema(schemas.RAW_LINES).parquet(f"{out}/raw_zone")
    again = str(tmp_path / "again")
    rebuilt = run_raw_to_silver(spark, rest, str(tmp_path / "lake2"), f"{name}_again", again, NOW).silver
    remaining = sorted(map(str, st.read_silver(spark, silver).select(*sv.SILVER_COLUMNS).collect()))
    assert remaining == sorted(map(str, rebuilt.select(*sv.SILVER_COLUMNS).collect())) and len(remaining) == report["silver"][1]
    assert spark.table(name).count() == len(remaining)
    layers = (spark.read.parquet(f"{out}/{layer}") for layer in ("event_store", "dead_letters"))
    second = offboard(spark, tenant, *layers, rest, silver, name, str(tmp_path / "out2")).collect()
    assert {r.layer: (r.removed, r.kept) for r in second} == {layer: (0, kept) for layer, (_, kept) in report.items()}


def test_only_lines_of_the_tenant_are_put_together_again(spark):
    a, b, c = (record("INSERT", f"{tenant}#1", DAY1) for tenant in "abc")
    lines = lines_df(spark, [a, b + c, c + a + b, b], "2026/03/01")
    left = remaining_lines(lines, owned_records(lines, "a"))
    assert sorted(r.value for r in left.collect()) == sorted([b + c, c + b, b])
    assert "LeftSemi" in left._jdf.queryExecution().optimizedPlan().toString()
