"""The dataset manifest on small made-up records, against a plain tree."""

import hashlib

from triagelake.llm import queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, _row string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    paths = [[] for _ in digests]
    level = 0
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for i, path in enumerate(paths):
            place = i // 3**level
            run = runs[place // 3]
            path.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        digests = [sha("".join(run)) for run in runs]
        level += 1
    return digests[0], paths


def test_every_record_has_its_proof(spark):
    sources = [None] * 5 + ["é"] * 28 + [""] + ["a"] * 9 + ["b"]
    texts = [None, "", "a\nb", "ü\n"]
    rows = [(i * 7 % 44, s, None if i % 3 else "en", i, texts[i % 4], texts[i % 4] if i % 2 else "x", 1, "r", "s") for i, s in enumerate(sources)]
    by = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        by.setdefault(r[1], []).append(r)
    trees = {s: tree([leaf(r[0], r[1], r[2], r[3], r[4]) for r in group]) for s, group in by.items()}
    root, tops = tree([subroot for subroot, _ in trees.values()])
    want = {}
    for (source, group), top in zip(by.items(), tops, strict=True):
        for r, path in zip(group, trees[source][1], strict=True):
            proof = [*path, *top]
            node = leaf(r[0], r[1], r[2], r[3], r[5])
            for before, after in proof:
                node = sha(before + node + after)
            own = leaf(r[0], r[1], r[2], r[3], r[4])
            want[r[0]] = (own, trees[source][0], root, sha("".join(a + b for a, b in proof)), node, node == root)
    # Blocks of three leaves, so that these few need several rounds.
    found = queries.manifest_check(spark.createDataFrame(rows, SCHEMA), height=1).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want
    assert 0 < sum(r.verified for r in found) < len(found)


def test_repeated_single_and_no_records(spark):
    row = (1, "a", "en", 1, "t", "t", 1, "r", "s")
    twice = queries.manifest_check(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert len(twice) == 2 and all(r.verified for r in twice)
    (alone,) = queries.manifest_check(spark.createDataFrame([row], SCHEMA)).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == sha("")
    assert queries.manifest_check(spark.createDataFrame([], SCHEMA)).collect() == []
