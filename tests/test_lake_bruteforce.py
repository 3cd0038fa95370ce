"""Silver state against a plain-Python reduction of the same raw lines."""

import json

from triagelake.plans import queries
from triagelake.sources.tables import read_table

WS = " \t\r\n"
RANK = {"REMOVE": 3, "MODIFY": 2, "INSERT": 1}


def split(value):
    """Depth-counting record splitter, aware of strings and escapes."""
    pieces, i, n = [], 0, len(value)
    while i < n:
        while i < n and value[i] in WS:
            i += 1
        if i >= n:
            break
        start, depth, in_str, esc = i, 0, False, False
        while i < n:
            c = value[i]
            if in_str:
                if esc:
                    esc = False
                elif c == "\\":
                    esc = True
                elif c == '"':
                    in_str = False
            elif c == '"':
                in_str = True
            elif c in "{[":
                depth += 1
            elif c in "}]":
                depth -= 1
                if depth == 0 and c == "}":
                    i += 1
                    break
            i += 1
        pieces.append(value[start:i].rstrip(WS))
    return pieces


def _reject(name):
    raise ValueError(name)


def text_of(doc, image, field):
    try:
        v = doc["dynamodb"][image][field]["S"]
    except (KeyError, TypeError):
        return None
    return v if isinstance(v, str) else None


def reduce(lines):
    quarantined, changes = set(), {}
    for path, line_no, value in lines:
        for seq, rec in enumerate(split(value), 1):
            try:
                doc = json.loads(rec, parse_constant=_reject)
            except ValueError:
                doc = None
            if not isinstance(doc, dict):
                quarantined.add((path, line_no, seq, "unparsable"))
                continue
            key = tuple(
                next((t for t in (text_of(doc, img, f) for img in ("Keys", "NewImage", "OldImage")) if t is not None), None)
                for f in ("id", "event_id")
            )
            if key[0] is None:
                quarantined.add((path, line_no, seq, "no_key"))
                continue
            name = doc.get("eventName") if isinstance(doc.get("eventName"), str) else None
            ts = (doc.get("dynamodb") or {}).get("ApproximateCreationDateTime")
            payload = text_of(doc, "NewImage", "payload")
            order = (ts if ts is not None else -1, RANK.get(name, 0), payload is not None, payload or "")
            row = (name, ts, text_of(doc, "NewImage", "client_id"), payload, text_of(doc, "NewImage", "event_type"))
            if key not in changes or order > changes[key][0]:
                changes[key] = (order, row)
    live = {k: r for k, (_, r) in changes.items() if r[0] in ("INSERT", "MODIFY")}
    return live, quarantined


def test_silver_matches_python(spark, tables_dir):
    lines = [(r["path"], r["line_no"], r["value"]) for r in read_table(spark, tables_dir, "raw_changes").collect()]
    live, quarantined = reduce(lines)
    got = {
        (r["id"], r["event_id"]): (r["event_name"], r["event_timestamp"], r["client_id"], r["payload"], r["event_type"])
        for r in queries.drop_deletes(spark, tables_dir).collect()
    }
    assert got == live
    q = {(r["path"], r["line_no"], r["seq"], r["error_type"]) for r in queries.raw_quarantine(spark, tables_dir).collect()}
    assert q == quarantined
