from pyspark.sql import functions as F

from tests.test_lake import DAY1, DAY2, NOW, lines_df, record
from triagelake.functions.text import day_from_path
from triagelake.operators import changes as ch
from triagelake.operators import refreshes
from triagelake.operators import silver as sv
from triagelake.plans import queries
from triagelake.plans.lake_job import IncrementalSilver
from triagelake.sources.tables import read_table

COLUMNS = ["id", "event_id", "client_id", "payload", "event_type", "event_name", "event_timestamp", "event_date"]


def compared(spark, lines, root):
    """The same history from silver before and after each refresh."""
    job, before, want = IncrementalSilver(spark, root, "refreshes_compared"), {}, set()
    landing = day_from_path(F.col("path"))
    days = sorted((r[0] for r in lines.select(landing).distinct().collect()), key=lambda d: (d is None, d))
    for number, day in enumerate(days):
        job.apply(lines.where(landing.eqNullSafe(F.lit(day))), number, NOW)
        after = {(r.id, r.event_id): r for r in job.silver().select(*COLUMNS).collect()}
        of = {True: lambda r: (r.event_date and r.event_date.date(),), False: lambda r: ()}
        touched, held = {}, {}
        for row in after.values():
            held[row.event_date and row.event_date.date()] = held.get(row.event_date and row.event_date.date(), 0) + 1
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            if old != new:
                for silver_day in {*of[old is not None](old), *of[new is not None](new)}:
                    touched[silver_day] = touched.get(silver_day, 0) + 1
        rows = {(day, d, "rewritten" if d in held else "cleared", held.get(d, 0), n) for d, n in touched.items()}
        want |= rows or {(day, None, "none", 0, 0)}
        before = after
    return want


def test_history_equals_comparing_silver_before_and_after(spark, tmp_path):
    days = [
        ("2026/03/01", [record("INSERT", "t#1", DAY1), record("INSERT", "t#2", None), record("REMOVE", "t#3", DAY2)]),
        ("2026/03/02", [record("MODIFY", "t#1", DAY2, '{"v":2}'), record("INSERT", "t#3", DAY1)]),
        ("2026/03/03", [record("INSERT", "t#1", DAY1)]),
        ("2026/03/04", [record("REMOVE", "t#1", DAY2 + 5), record("MODIFY", "t#2", None, '{"v":9}'), "{"]),
        ("x/y/z", [record("INSERT", "t#4", DAY2)]),
    ]
    lines = lines_df(spark, days[0][1], days[0][0])
    for day, rows in days[1:]:
        lines = lines.unionByName(lines_df(spark, rows, day))
    history = refreshes.silver_refresh_history(lines, ch.change_flatten(ch.parsed_changes(lines)))
    want = compared(spark, lines, str(tmp_path / "lake"))
    assert {tuple(r) for r in history.collect()} == want and history.count() == len(want)
    for _ in range(2):
        assert {tuple(r) for r in refreshes.write_refresh_history(history, str(tmp_path / "history")).collect()} == want


def test_rows_of_the_last_refresh_add_up_to_silver(spark, tables_dir):
    history = queries.silver_refresh_history(spark, tables_dir)
    last = history.where("silver_day is not null").groupBy("silver_day").agg(
        F.max_by("rows_written", F.coalesce("landing_day", F.lit("9999-01-01").cast("date"))).alias("n")
    )
    lines = read_table(spark, tables_dir, "raw_changes").unionByName(read_table(spark, tables_dir, "backfill_changes"))
    silver = sv.silver_rows(ch.change_flatten(ch.parsed_changes(lines)), NOW).where("event_date is not null").groupBy(F.to_date("event_date").alias("silver_day")).agg(F.count("*").alias("n"))
    assert sorted(last.where("n > 0").collect()) == sorted(silver.collect())
