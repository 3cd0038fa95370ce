import pandas as pd

from triagelake.streaming import key_groups
from triagelake.streaming.monitors import CountedRow, KeyOutcomes
from triagelake.streaming.store_stream import FirstOfKey

KEYS = [f"k{i}" for i in range(500)]


class Listed:
    """A list state in memory that counts the calls to it."""

    def __init__(self):
        self.rows, self.calls = [], 0

    def getListState(self, name, schema):
        state = Listed()
        self.states = {**getattr(self, "states", {}), name: state}
        return state

    def get(self):
        self.calls += 1
        return iter(list(self.rows))

    def appendValue(self, row):
        self.calls += 1
        self.rows.append(row)

    def put(self, rows):
        self.calls += 1
        self.rows = list(rows)


def started(processor):
    handle = Listed()
    processor.init(handle)
    return processor, handle.states


def handled(processor, rows):
    """The rows that a processor gives for one group's rows."""
    return [row for part in processor.handleInputRows((0,), iter([pd.DataFrame(rows)]), None) for row in part.to_dict("records")]


def test_a_group_takes_few_calls_for_many_keys():
    first, states = started(FirstOfKey("at"))
    rows = [{"key": key, "at": at} for key in KEYS for at in (2, 1)]
    assert sorted(row["key"] for row in handled(first, rows) if row["at"] == 1) == sorted(KEYS)
    assert handled(first, [*rows, {"key": "new", "at": 3}]) == [{"key": "new", "at": 3}]
    assert states["taken"].calls == 4


def test_counted_rows_take_few_calls_for_many_deliveries():
    counted, states = started(CountedRow())
    rows = [{"delivery": key, "received": 5, "body": "b", "client_id": "t", "event_id": key, "outcome": ""} for key in KEYS]
    assert len(handled(counted, rows)) == len(KEYS)
    assert not handled(counted, rows)
    assert sum(state.calls for state in states.values()) == 4


def test_outcomes_take_few_calls_for_many_keys():
    outcomes, states = started(KeyOutcomes())
    rows = [{"key": key, "client_id": "t", "outcome": "", "change": 1} for key in KEYS]
    counts = {row["outcome"]: row["change"] for row in handled(outcomes, rows)}
    assert counts == {"stored": len(KEYS), "duplicate": 0}
    assert states["seen"].calls == 2


def test_smaller_body_counts_among_rows_received_together():
    counted, _ = started(CountedRow())

    def changes(body, outcome):
        row = {"delivery": "d", "received": 5, "body": body, "client_id": "t", "event_id": "e", "outcome": outcome}
        return [(r["outcome"], r["change"]) for r in handled(counted, [row])]

    assert changes("m", "first") == [("first", 1)]
    assert changes("z", "greater") == []
    assert changes("a", "smaller") == [("first", -1), ("smaller", 1)]
    assert changes("b", "between") == []


def test_long_lists_are_written_anew():
    handle = Listed()
    values = key_groups.KeyValues(handle, "values")
    for i in range(3 * key_groups.MAX_ENTRIES):
        values.add({"last": i, str(i % 7): i}, values.read())
    assert len(handle.states["values"].rows) <= key_groups.MAX_ENTRIES + 1
    assert values.read()["last"] == 3 * key_groups.MAX_ENTRIES - 1 and len(values.read()) == 8
