"""Corpus jobs on small made-up rows, odd ones among them, against plain versions."""

import base64
import datetime as dt
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from triagelake.llm import archives, caps, languages, mixing, records, segmentations, simhash, token_counts, top_k, toxicity
from triagelake.llm.vocabulary import PieceCounts, read_file, tokenizer_file
from triagelake.session import work_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long"
#: Made-up texts: null, empty, blank, one long word, control characters, special strings, other scripts.
ODD = [None, "", " ", "\n\n a  b\n", "x" * 5000, "a\x1cb \x00 c", "<|endoftext|> </s> ▁ a▁b", "日本語 😀 é ñ", "  lead and trail  ", "Same same SAME"]


def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    pieces = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reached(ids, near):
    """The smallest id that each id reaches over pairs for which ``near`` holds."""
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if near(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups(spark):
    rng = random.Random(1)
    base = [words(rng, "abcdefgh", 60) for _ in range(6)]
    texts = ODD + base + [b + " more" for b in base] + base[:2]
    prints = [plain_fingerprint(t) for t in texts]
    want = reached(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (prints[i], want[i]) for i in want}
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert kept.schema == documents(spark, texts).schema


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_blocks_are_not_broadcast(spark, tmp_path):
    """Rows are many times larger once exploded than the file that Spark sizes them by."""
    spark.range(100).selectExpr("xxhash64(id) AS fingerprint", "id AS first").write.parquet(str(tmp_path / "values"))
    plan = plan_of(simhash.close_pairs(spark.read.parquet(str(tmp_path / "values"))))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_are_shuffled_once(spark, tmp_path):
    rng = random.Random(5)
    documents(spark, [words(rng, "abcdefgh", 30) for _ in range(40)]).write.parquet(str(tmp_path / "documents"))
    rows = spark.read.parquet(str(tmp_path / "documents"))
    for kept in (simhash.drop_near_duplicates(rows), mixing.mixed_documents(rows)):
        scans = [line for line in plan_of(kept).splitlines() if "FileScan" in line and "text" in line]
        assert len(scans) == 1 and plan_of(kept).count("Exchange hashpartitioning") == 2
        assert kept.count() == kept.where("text is not null").count() > 0


def test_close_pairs_find_every_pair(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in base for k in (0, 1, 2, 3, 4)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.close_pairs(spark.createDataFrame([(s, i) for i, s in enumerate(signed)], "fingerprint long, first long"))
    want = {(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2}
    assert {(max(r), min(r)) for r in found.collect()} == want


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(documents(spark, ODD), path, frequent=3).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)
    }


def test_token_records_round_trip(spark):
    path, folder = tokenizer_file("word_bpe_49k.json"), work_root(spark, "records")
    library = tokenizers.Tokenizer.from_file(path)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]
    index = records.write_token_records(documents(spark, ODD), path, folder, end_id=2)
    starts = np.cumsum([0, *map(len, want)])
    found = records.read_token_records(index, folder).collect()
    assert {r.doc_id: (r.start, r.ids) for r in found} == {i: (starts[i], ids) for i, ids in enumerate(want)}
    digests = {r.doc_id: tuple(r.digest) for r in records.digest_token_records(index, folder).collect()}
    assert digests == {i: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(want)}


def test_checksums():
    # The published check value of CRC-32C, masked as records have it.
    crc = 0xE3069283
    assert records.masked_crcs([b"123456789"]).tolist() == [((crc >> 15 | crc << 17) + 0xA282EAD8) % (1 << 32)]
    record = records.framed([b"x" * 700])[0]
    with pytest.raises(ValueError, match="damaged"):
        records.unframed([record[:50] + b"y" + record[51:]])


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_LINES", 3)
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>ü</p>", "\r\n\r\nWARC/1.1", "<p>a</p>"] * 3
    urls = [None, "", "http://A.example.org/x?q=1#f", "https://a.example.org:8443/", "no url", "http://[bad", "http://b.example/ü x"] * 3
    pages = spark.createDataFrame([(i, u, h, "z") for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string, same string")
    folder = work_root(spark, "archives")
    archives.write_archives(pages, folder, dt.datetime(2026, 1, 1), revisit_from_bytes=1)
    found = archives.read_records(archives.look_up(pages.select("url"), folder), folder).collect()
    assert len(found) == len(html)
    for row in found:
        payload = (html[row.page_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "").encode() == payload)
        original = last if payload and last != row.page_id else None
        assert (row.refers_to, row.payload_bytes) == (original, len(payload))
        assert row.payload == (None if original is not None else payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    one = archives.read_records(archives.look_up(spark.createDataFrame([("https://a.example.org/x?q=1",)], "url string"), folder), folder)
    assert {r.page_id % 7 for r in one.collect()} == {2}
    assert archives.url_key("http://User@WWW.Example.org:80/a?b#c") == "org,example,www)/a?b"


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = ODD + [words(rng, "abc", rng.randint(1, 60)) for _ in range(600)]
    found = mixing.mix(documents(spark, texts)).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert {r.doc_id: r.size for r in found} == dict(enumerate(sizes))
    by_target = {}
    for r in found:
        by_target.setdefault((r.source_size, r.target), []).append(r)
    assert math.isclose(sum(t for _, t in by_target), sum(sizes))
    for (size, target), rows in by_target.items():
        assert target <= 3 * size and all(0 <= r.copies <= 3 for r in rows)
        assert abs(sum(r.copies * r.size for r in rows) - target) <= 0.01 * target
    again = mixing.mix(documents(spark, texts).repartition(5)).collect()
    assert sorted(again) == sorted(found)
    assert mixing.mixed_documents(documents(spark, texts)).count() == sum(r.copies for r in found)


def test_targets_share_what_a_small_source_leaves(spark):
    rows = [("a", 10, 1), ("b", 1, 2), ("c", 100, 3)]
    found = mixing.capped_targets(spark.createDataFrame(rows, "source string, source_size long, weight long"), 3)
    assert {r.source: r.target for r in found.collect()} == pytest.approx({"a": 27.0, "b": 3.0, "c": 81.0})


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 40)
    rng = np.random.default_rng(4)
    matrix = np.concatenate([rng.integers(-9, 9, (150, 8)), np.zeros((3, 8), int), np.ones((9, 8), int)])
    rows = spark.createDataFrame([(i, [*map(int, v)]) for i, v in enumerate(matrix)], "vec_id long, vector array<int>")
    found = top_k.top_inner_products(rows, rows.where("vec_id % 7 = 0"), 5).collect()
    want = []
    for q in range(0, len(matrix), 7):
        best = sorted((-int(matrix[q] @ v), i) for i, v in enumerate(matrix) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert top_k.top_inner_products(rows.where("vec_id = 0"), rows.where("vec_id = 0"), 5).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK", 16)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 24))
    matrix = np.concatenate([base, *[base[:3] + rng.normal(scale=0.08, size=(3, 24)) for _ in range(20)], base[:4]])
    rows = [(i, v.tolist(), i % 2 if i < 12 else 0) for i, v in enumerate(matrix)]
    odd = [None, [0.0] * 24, [math.nan] * 24, [None] * 24, [math.inf] * 24, [1.0] * 3]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    units = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[: len(matrix)]}
    near = lambda a, b: a != b and a in units and b in units and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98
    ids = [r[0] for r in rows]
    root = reached(ids, near)
    found = caps.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {a: (sum(near(a, b) for b in ids), root[a]) for a in ids}


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up languages of different letters, and an invented insult with changing endings.
    texts = [(i, words(rng, "aeioulmnr" if i % 2 else "aeckstzhw", 40), "xx" if i % 2 else "yy") for i in range(400)]
    toxic = {i for i, _, _ in texts if i % 10 < 2}
    texts = [(i, f"grobt{rng.choice('aeiou')} {t}" if i in toxic else t, lang) for i, t, lang in texts]
    frame = spark.createDataFrame([*texts, (900, None, "xx"), (901, "12 !", None), (902, "", "yy")], "doc_id long, text string, lang string")
    language = languages.recogniser(spark, *languages.train(frame.where("doc_id < 300 or doc_id >= 900")))
    found = {r.doc_id: r.x for r in frame.select("doc_id", language("text").alias("x")).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in texts[300:])
    assert {(found[i].lang_pred, found[i].score, found[i].accepted) for i in (900, 901, 902)} == {("und", 0.0, False)}
    labels = frame.select("doc_id", F.col("doc_id").isin(*toxic).cast("int").alias("toxic"))
    score = toxicity.scorer(spark, toxicity.train(frame.where("doc_id < 300"), labels.where("doc_id < 300"), bags=2))
    assert {r.doc_id for r in frame.where(score("text") >= 0.5).collect()} == toxic


def test_segmentations_are_distinct_exact_and_fairly_drawn(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    found = segmentations.sample_segmentations(documents(spark, ODD), path, most=3)
    rows = segmentations.decode(found, path).collect()
    assert {r.text for r in rows if r.doc_id > 1} <= {t.replace("▁", " ") for t in ODD if t}
    drawn = [(r.doc_id, tuple(r.ids)) for r in found.collect()]
    assert len(drawn) == len(set(drawn)) and Counter(i for i, _ in drawn)[9] == 3
    pieces = segmentations.Pieces(read_file(path))
    split, n = PieceCounts.split("the cat"), 4000
    keys = [xxh64_intdigest(str(i)) for i in range(n)]
    samples = segmentations.sample(pieces, [split] * n, keys, 2)
    logs = {tuple(ids.tolist()): log for rows in samples for ids, log, _ in rows}
    first = Counter(tuple(rows[0][0].tolist()) for rows in samples)
    assert all(abs(first[ids] / n - math.exp(log)) < 0.04 for ids, log in logs.items())


def test_empty_tables(spark):
    none = documents(spark, ODD).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert segmentations.sample_segmentations(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert caps.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<int>")
    assert top_k.top_inner_products(vectors, vectors, 5).count() == 0
    folder = work_root(spark, "none")
    index = records.write_token_records(none, tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    assert records.read_token_records(index, folder).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(pages, folder, dt.datetime(2026, 1, 1))
    assert archives.read_records(archives.look_up(pages.select("url"), folder), folder).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus_pipeline.queries.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0.85 * docs.count()
