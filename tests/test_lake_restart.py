"""Silver refreshes that stop half-way, keys without a change time, and a silver folder that moves."""

import pytest

from triagelake.operators import silver as sv
from triagelake.plans.lake_job import IncrementalSilver, run_raw_to_silver, stage_changes
from triagelake.sources import silver_table as st

from tests.test_lake import DAY1, DAY2, NOW, lines_df, record

COLUMNS = [c for c in sv.SILVER_COLUMNS if c != "processed_at"]


@pytest.mark.parametrize("stop_at", ["before silver", "before its state"])
def test_refresh_replayed_after_a_stop_equals_full_rebuild(spark, tmp_path, monkeypatch, stop_at):
    first = lines_df(spark, [record("INSERT", "t#1", DAY1), record("INSERT", "t#2", None), record("INSERT", "t#3", DAY1)])
    moved = [record("MODIFY", "t#1", DAY2, '{"v":2}'), record("MODIFY", "t#2", DAY2, '{"v":2}')]
    second = lines_df(spark, moved, "2026/03/02")
    job = IncrementalSilver(spark, str(tmp_path / "part"), f"silver_stopped_{len(stop_at)}")
    job.apply(first, 0, NOW)
    write = st.write_days

    def stopping(*args, **options):
        if stop_at == "before its state":
            write(*args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(st, "write_days", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        job.apply(second, 1, NOW)
    monkeypatch.setattr(st, "write_days", write)
    job.apply(second, 1, NOW)
    both, root = first.unionByName(second), str(tmp_path / "silver")
    table = f"silver_whole_{len(stop_at)}"
    run_raw_to_silver(spark, first, str(tmp_path / "a"), table, root, NOW)
    full = run_raw_to_silver(spark, both, str(tmp_path / "b"), table, root, NOW).silver
    rows = sorted(job.silver().select(*COLUMNS).collect())
    assert rows == sorted(full.select(*COLUMNS).collect()) == sorted(st.read_silver(spark, root).select(*COLUMNS).collect())
    assert [r.id for r in rows] == ["t#1", "t#2", "t#3"]


def test_registering_silver_follows_its_folder(spark, tmp_path):
    for folder, key in (("old", "t#1"), ("new", "t#2")):
        lines = lines_df(spark, [record("INSERT", key, DAY1)])
        run_raw_to_silver(spark, lines, str(tmp_path / f"work-{folder}"), f"silver_{folder}", str(tmp_path / folder), NOW)
        st.register_silver(spark, "silver_moving", str(tmp_path / folder))
        assert [r.id for r in spark.table("silver_moving").collect()] == [key]
    assert st.read_silver(spark, str(tmp_path / "old")).count() == 1


def test_a_day_has_few_files(spark, tmp_path):
    lines = lines_df(spark, [record("INSERT", f"t#{i}", DAY1 + i * 40_000_000) for i in range(40)]).repartition(8)
    root = tmp_path / "silver"
    run_raw_to_silver(spark, lines, str(tmp_path / "work"), "silver_few_files", str(root), NOW)
    days = [*root.glob("year=*/month=*/day=*")]
    assert len(days) > 10 and all(len([*day.glob("part-*.parquet")]) == 1 for day in days)


def test_state_has_one_file_for_each_bucket_however_many_tasks_write(spark, tmp_path):
    lines = lines_df(spark, [record("INSERT", f"t#{i}", DAY1 + i) for i in range(400)])
    job = IncrementalSilver(spark, str(tmp_path), "silver_state_files", buckets=4)
    many_tasks = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "1m"}
    before = {name: spark.conf.get(name) for name in many_tasks}
    for name, value in many_tasks.items():
        spark.conf.set(name, value)
    try:
        for increment in range(2):
            job.apply(lines if increment == 0 else lines_df(spark, [record("REMOVE", "t#7", DAY2)]), increment, NOW)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folders = [*(tmp_path / "state").glob("bucket=*/increment=*")]
    assert len(folders) == 5 and all(len([*folder.glob("part-*.parquet")]) == 1 for folder in folders)
    assert job.silver().count() == 399


def test_only_records_set_aside_are_staged_with_their_text(spark, tmp_path):
    staged, _, _ = stage_changes(lines_df(spark, [record("INSERT", "t#1", DAY1), "{"]), str(tmp_path))
    rows = {r.error_type is None: r for r in staged.collect()}
    assert rows[True].record is None and rows[True].id == "t#1" and rows[False].record == "{"
