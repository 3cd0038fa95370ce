"""Removal of repeated passages on small made-up texts, against a plain version."""

import random
import re

import pytest

from triagelake.llm import repeats

SCHEMA = "doc_id long, text string, file string, group int"


def plain(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(13)}
        want[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    return want


def made_up(seed, n):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") + rng.choice("xyzü") for _ in range(rng.randint(10, 40))] for _ in range(12)]
    texts = [None, "", " \n", "word", "same " * 40, "same " * 39, "a b " * 30, "\x1c b\x85c   d " * 9]
    while len(texts) < n:
        words = []
        for _ in range(rng.randint(1, 5)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "other"
            words += passage[rng.randint(0, 3) :] + [str(rng.random())] * rng.randint(0, 2)
        texts.append(rng.choice(["  ", "\n", "\t "]).join(words))
    ids = rng.sample(range(10 * n), n)
    return [(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)]


@pytest.mark.parametrize("most", [repeats.MOST, 3])
def test_equals_plain_version(spark, most):
    rows = made_up(3, 150)
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(7), most=most).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == plain(rows)


def test_shared_missing_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text, "x", 1), (1, text, "x", 1), (None, text, "x", 1), (2, text + " more", "x", 1)]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 20)]
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
