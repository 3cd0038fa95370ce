import datetime as dt
import json

from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import changes as ch
from triagelake.operators import silver as sv
from triagelake.plans.lake_job import IncrementalSilver, run_raw_to_silver

NOW = dt.datetime(2026, 4, 1)


def record(name, key, ms, payload=None, keys=True, new_image=True, old_image=False):
    """A change record shaped like the store's feed (made up for the test)."""
    image = {"id": {"S": key}, "client_id": {"S": key.split("#")[0]}, "event_id": {"S": key.split("#")[1]},
             "event_type": {"S": "T"}, "payload": {"S": payload or "{}"}, "created_at": {"S": "x"}}
    dyn = {"ApproximateCreationDateTime": ms}
    if keys:
        dyn["Keys"] = {"id": {"S": key}, "event_id": {"S": key.split("#")[1]}}
    if new_image and name != "REMOVE":
        dyn["NewImage"] = image
    if old_image:
        dyn["OldImage"] = image
    return json.dumps({"eventName": name, "dynamodb": dyn}, separators=(",", ":"))


def lines_df(spark, values, day="2026/03/01"):
    y, m, d = day.split("/")
    return spark.createDataFrame(
        [(f"raw/year={y}/month={m}/day={d}/f1", i + 1, v) for i, v in enumerate(values)], schemas.RAW_LINES
    )


def test_split_respects_strings_and_keeps_cut_record(spark):
    a = '{"a":"x}{y"}'
    b = '{"b":{"c":1}}'
    cut = '{"d":"tr'
    df = lines_df(spark, [a + b + " " + cut, "   ", a + "\n"])
    got = [(r["line_no"], r["seq"], r["record"]) for r in ch.split_concatenated_json(df).orderBy("line_no", "seq").collect()]
    assert got == [(1, 1, a), (1, 2, b), (1, 3, cut), (3, 1, a)]


def test_split_of_deep_mismatched_and_many_records(spark):
    deep = '{"a":' * 20 + "1" + "}" * 20
    lines = [deep + '{"x":1}' + deep, '{"a":1}]{"b":2}{', 'x{"a":1}{"b":2}', '{"a":[1}{"b":2]}{"c":3}', '{"n":[{}]}' * 5000]
    got = {}
    for row in ch.split_concatenated_json(lines_df(spark, lines)).orderBy("line_no", "seq").collect():
        got.setdefault(row.line_no, []).append(row.record)
    assert got == {
        1: [deep, '{"x":1}', deep],
        2: ['{"a":1}', ']{"b":2}', "{"],
        3: ['x{"a":1}', '{"b":2}'],
        4: ['{"a":[1}{"b":2]}', '{"c":3}'],
        5: ['{"n":[{}]}'] * 5000,
    }


def test_quarantine_and_key_fallback(spark):
    recs = [
        record("INSERT", "t#1", 1000),
        record("REMOVE", "t#2", 1000, keys=False, old_image=True),
        json.dumps({"eventName": "INSERT", "dynamodb": {"ApproximateCreationDateTime": 5}}),
        '{"eventName":"INSERT"',
    ]
    parsed = ch.parsed_changes(lines_df(spark, ["".join(recs)]))
    q = {r["seq"]: r["error_type"] for r in ch.raw_quarantine(parsed).collect()}
    assert q == {3: "no_key", 4: "unparsable"}
    flat = {r["seq"]: r for r in ch.change_flatten(parsed).collect()}
    assert flat[2]["id"] == "t#2" and flat[2]["payload"] is None


def test_latest_state_ties_and_late_old_insert(spark):
    recs = [
        record("INSERT", "t#1", 2000, '{"v":1}'),
        record("REMOVE", "t#1", 2000),  # same millisecond: the delete wins
        record("INSERT", "t#2", 3000, '{"v":1}'),
        record("REMOVE", "t#2", 5000),
        record("INSERT", "t#2", 1000, '{"v":0}'),  # an old insert landing after the delete
        record("MODIFY", "t#3", 7000, '{"v":"a"}'),
        record("MODIFY", "t#3", 7000, '{"v":"b"}'),  # same time and operation: greater payload
        record("INSERT", "t#4", 1704067207179, '{"v":4}'),
    ]
    flat = ch.change_flatten(ch.parsed_changes(lines_df(spark, recs)))
    state = {r["id"]: r for r in sv.latest_state(flat).collect()}
    assert state["t#1"]["event_name"] == "REMOVE" and state["t#2"]["changes"] == 3
    assert state["t#3"]["payload"] == '{"v":"b"}'
    live = {r["id"] for r in sv.drop_deletes(sv.latest_state(flat)).collect()}
    assert live == {"t#3", "t#4"}
    rows = {r["id"]: r for r in sv.silver_rows(flat, NOW).collect()}
    assert rows["t#4"]["event_date"] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert (rows["t#4"]["year"], rows["t#4"]["month"], rows["t#4"]["day"]) == (2024, 1, 1)
    hist = [(r["rank"], r["event_name"]) for r in sv.key_change_history(flat).where("id = 't#2'").orderBy("rank").collect()]
    assert hist == [(1, "REMOVE"), (2, "INSERT"), (3, "INSERT")]


DAY1 = 1772323200000  # 2026-03-01T00:00:00Z
DAY2 = DAY1 + 86_400_000


def test_silver_write_clears_emptied_day(spark, tmp_path):
    first = lines_df(spark, [record("INSERT", "t#1", DAY1 + 5, '{"v":1}')])
    table = "silver_emptied_test"
    root = str(tmp_path / "silver")
    run_raw_to_silver(spark, first, str(tmp_path / "w1"), table, root, NOW)
    moved = first.unionByName(lines_df(spark, [record("MODIFY", "t#1", DAY2 + 5, '{"v":2}')], "2026/03/02"))
    run = run_raw_to_silver(spark, moved, str(tmp_path / "w2"), table, root, NOW)
    files = spark.read.schema(schemas.SILVER).parquet(root)
    assert [(r["day"], r["count"]) for r in files.groupBy("day").count().collect()] == [(2, 1)]
    assert spark.sql(f"SELECT day, count(*) c FROM {table} GROUP BY day").collect() == [(2, 1)]
    assert run.counts["raw_lines"] == 2 and run.counts["silver_rows"] == 1


def test_incremental_equals_full_rebuild(spark, tmp_path):
    inc1 = lines_df(spark, [record("INSERT", "t#1", DAY1 + 5, '{"v":1}'), record("INSERT", "t#2", DAY1 + 6)])
    inc2 = lines_df(
        spark,
        [record("REMOVE", "t#2", DAY2), record("MODIFY", "t#1", DAY2 + 9, '{"v":2}'), record("INSERT", "t#3", DAY1 + 1)],
        "2026/03/02",
    )
    inc3 = lines_df(spark, [record("INSERT", "t#2", DAY1 + 1, '{"late":1}')], "2026/03/03")
    job = IncrementalSilver(spark, str(tmp_path / "inc"), "silver_incremental_test")
    for i, inc in enumerate([inc1, inc2, inc3]):
        job.apply(inc, i, NOW + dt.timedelta(hours=i))
    job.apply(inc2, 1, NOW + dt.timedelta(hours=1))  # a replayed increment changes nothing
    full = run_raw_to_silver(
        spark, inc1.unionByName(inc2).unionByName(inc3), str(tmp_path / "full"), "silver_full_test",
        str(tmp_path / "full_silver"), NOW,
    ).silver
    cols = [c for c in sv.SILVER_COLUMNS if c != "processed_at"]
    assert sorted(job.silver().select(*cols).collect()) == sorted(full.select(*cols).collect())
    got = {r["id"]: r["processed_at"] for r in job.silver().collect()}
    assert got == {"t#1": NOW + dt.timedelta(hours=1), "t#3": NOW + dt.timedelta(hours=1)}
    assert {r["day"] for r in job.silver().collect()} == {1, 2}


def test_raw_retention_expires_only_old_days(spark, tmp_path):
    from triagelake.sources import raw_zone as rz

    root = str(tmp_path / "zone")
    records = spark.createDataFrame(
        [(record("INSERT", "t#1", DAY1), dt.datetime(2026, 1, 1, 10)),
         (record("INSERT", "t#2", DAY2), dt.datetime(2026, 3, 20, 10))],
        "record string, arrival timestamp",
    )
    rz.land_records(records, root)
    raw_root = f"{root}/{rz.RAW_FOLDER}"
    lines = rz.read_raw_zone(spark, raw_root)
    report = {r["landing_day"]: (r["lines"], r["expired"]) for r in rz.raw_retention(lines, dt.date(2026, 4, 1)).collect()}
    assert report == {dt.date(2026, 1, 1): (1, True), dt.date(2026, 3, 20): (1, False)}
    rz.register_raw_zone(spark, "raw_zone_retention_test", raw_root)
    expired = rz.expire_raw_days(spark, "raw_zone_retention_test", lines, dt.date(2026, 4, 1))
    assert expired == [dt.date(2026, 1, 1)]
    left = rz.read_raw_zone(spark, raw_root).where("value != ''")
    assert [r["path"].split("/")[1:4] for r in left.collect()] == [["year=2026", "month=03", "day=20"]]


def test_silver_without_a_live_row(spark, tmp_path):
    root, table = str(tmp_path / "silver"), "silver_all_removed"
    live = lines_df(spark, [record("INSERT", "t#1", DAY1)])
    removed = live.unionByName(lines_df(spark, [record("REMOVE", "t#1", DAY2)]))
    for lines, rows in ((live, 1), (removed, 0), (live.limit(0), 0)):
        run = run_raw_to_silver(spark, lines, str(tmp_path / f"work-{rows}"), table, root, NOW)
        assert run.silver.count() == run.counts["silver_rows"] == spark.table(table).count() == rows
