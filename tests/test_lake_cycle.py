import datetime as dt

import pytest

from tests.test_lake import DAY1, DAY2, lines_df, record
from triagelake.plans.lake_cycle import LakeCycle

HOUR = 3_600_000


@pytest.fixture
def lines(spark):
    days = [
        ("2026/03/01", [record("INSERT", "t#kept", DAY1), record("INSERT", "t#gone", DAY1), record("INSERT", "t#late", DAY1)]),
        ("2026/03/02", [record("REMOVE", "t#gone", DAY2), record("MODIFY", "t#late", DAY2, '{"v":2}')]),
        ("2026/03/09", [record("INSERT", "t#new", DAY2 + HOUR)]),
        # Old changes that land again when the newer ones have expired.
        ("2026/03/10", [record("INSERT", "t#gone", DAY1), record("INSERT", "t#late", DAY1)]),
    ]
    frames = [lines_df(spark, rows, day) for day, rows in days]
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    undated = lines_df(spark, [record("INSERT", "t#undated", DAY1)])
    return whole.unionByName(undated.withColumn("path", undated.path.substr(1, 3)))


def state(lake):
    return {r.id: (r.payload, r.in_raw) for r in lake.silver_with_origin().collect()}


def test_silver_outlives_the_raw_zone(spark, tmp_path, lines):
    lake = LakeCycle(spark, str(tmp_path / "lake"), "cycle_test", days=5)
    lake.run(lines)
    kept = state(lake)
    assert set(kept) == {"t#kept", "t#late", "t#new", "t#undated"}
    assert kept["t#late"] == ('{"v":2}', False)
    assert {key: in_raw for key, (_, in_raw) in kept.items() if in_raw} == {"t#new": True, "t#undated": True}
    assert lake.landed_days() == [dt.date(2026, 3, 9), dt.date(2026, 3, 10), dt.date.max]
    assert spark.table("cycle_test").count() == 4
    # Another run takes up the last day again and changes nothing.
    lake.run(lines)
    assert state(lake) == kept


def test_a_stopped_cycle_resumes(spark, tmp_path, lines, monkeypatch):
    whole = LakeCycle(spark, str(tmp_path / "whole"), "cycle_whole", days=5)
    whole.run(lines)
    lake = LakeCycle(spark, str(tmp_path / "part"), "cycle_part", days=5)
    apply, calls = lake.increments.apply_changes, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return apply(*args)

    monkeypatch.setattr(lake.increments, "apply_changes", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        lake.run(lines)
    lake.run(lines)
    assert state(lake) == state(whole)
