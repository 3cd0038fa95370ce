import datetime as dt
import json
import random

from triagelake import schemas
from triagelake.operators import audit
from triagelake.operators import changes as ch
from triagelake.operators import silver as sv

DAY_MS = 86_400_000


def change(name, ms, old=None, new=None, key="k"):
    """A change record; an image is a dict of texts, or None for no row."""
    images = {
        image: {field: {"S": text} for field, text in row.items()}
        for image, row in (("OldImage", old), ("NewImage", new))
        if row is not None
    }
    keys = {"id": {"S": key}, "event_id": {"S": key}}
    return json.dumps({"eventName": name, "dynamodb": {"ApproximateCreationDateTime": ms, "Keys": keys, **images}})


def flat(spark, records):
    path = "raw/year=2026/month=03/day=01/f1"
    lines = [(path, i, record) for i, record in enumerate(records, 1)]
    return ch.change_flatten(ch.parsed_changes(spark.createDataFrame(lines, schemas.RAW_LINES)))


def test_changes_that_do_not_follow_from_the_one_before(spark):
    a, b, c = ({"payload": text, "client_id": "t"} for text in "abc")
    a_reordered = dict(reversed(a.items()))
    records = [
        change("INSERT", 1, new=a),
        change("MODIFY", 2, old=a_reordered, new=b),
        change("MODIFY", 5 * DAY_MS, old=c, new=a),
        change("REMOVE", 5 * DAY_MS + 1, old=a),
        change("MODIFY", 9 * DAY_MS, old=b, new=c),
        change("INSERT", 9 * DAY_MS + 1, new=a),
        change("REMOVE", 7, old=a, key="first seen when removed"),
        change("INSERT", 7, new=a, key="complete"),
        # Null instead of an absent image.
        change("REMOVE", 8, old=a, key="complete").replace('"OldImage"', '"NewImage": null, "OldImage"'),
    ]
    want = {
        ("k", 4, "different_row"),
        ("k", 2, "unknown_row"),
        ("k", 1, "forgotten_row"),
        ("first seen when removed", 1, "unknown_row"),
    }
    for landed in (records, records[::-1] + records):
        assert {(r.id, r.rank, r.finding) for r in sv.change_gap_audit(flat(spark, landed)).collect()} == want


def test_history_ranks_run_on_over_days(spark):
    times = [None, 3, 3 * DAY_MS, 3 * DAY_MS + 5, 3 * DAY_MS + 5, 8 * DAY_MS, -4]
    records = [change("INSERT", ms, new={"payload": str(i)}) for i, ms in enumerate(times)]
    rows = sv.key_change_history(flat(spark, records)).orderBy("rank").collect()
    assert [(r.rank, r.payload) for r in rows] == [(1, "5"), (2, "4"), (3, "3"), (4, "2"), (5, "1"), (6, "6"), (7, "0")]


def test_concurrency_equals_a_count_at_every_instant(spark):
    zero = dt.datetime(2026, 3, 1, 12)
    rng = random.Random(5)
    # Half-second steps, so that many spans touch; some never end, end too late, at once or before they start.
    spans = [(rng.randrange(400), rng.choice([None, -2, 0, 1, 3, 20, 59, 60, 200])) for _ in range(150)]
    rows = [
        (f"m{i}", 1, zero + dt.timedelta(seconds=s / 2), None if n is None else zero + dt.timedelta(seconds=(s + n) / 2))
        for i, (s, n) in enumerate(spans)
    ]
    runs = [(s, s + min(60 if n is None else n, 60)) for s, n in spans if n is None or n > 0]
    want = {}
    for minute in range(0, 480, 120):
        running = [sum(s <= at < e for s, e in runs) for at in range(minute, minute + 120)]
        if any(running):
            started = sum(minute <= s < minute + 120 for s, _ in runs)
            want[zero + dt.timedelta(seconds=minute / 2)] = (started, max(running), sum(running) * 500_000)
    got = audit.triage_concurrency(spark.createDataFrame(rows, schemas.DELIVERY_SPANS)).collect()
    assert {r.minute: (r.started, r.peak, r.busy_us) for r in got} == want
    assert audit.triage_concurrency(spark.createDataFrame([], schemas.DELIVERY_SPANS)).collect() == []
