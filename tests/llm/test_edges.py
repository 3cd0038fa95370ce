"""Corpus queries and pipeline stages over a small made-up folder of tables with odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import ODD, plain_fingerprint, words
from triagelake.llm import languages, queries, top_k, toxicity
from triagelake.llm.vocabulary import WordIds, read_file, tokenizer_file

#: Columns that jobs use themselves.
CLASHING = ["positive", "bag", "counts", "n", "row", "id", "nth", "picked_id", "fingerprint", "component_id", "copies", "size"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = tmp_path_factory.mktemp("tables"), random.Random(8)
    texts = ODD + ["½ ²", "I'm 3%% don't%% (a) x). <|endoftext|>%"] + [words(rng, "aeioulmnr" if i % 2 else "aeckstzhw", 50) for i in range(120)]
    rows = [(i, t, "xx" if i % 2 else "yy", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    # An id on three rows, as it may come from a faulty export.
    rows += [rows[20]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(1) for c in CLASHING}).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)], i % 2) for i in range(160)]
    vectors += [(200, None, 0), (201, [float("nan")] * 6, 0), (202, [None] * 6, 0), (250, [1e30, -1e30, 0.0, 0.0, 0.0, 0.0], 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(f"{root}/embeddings.parquet")
    return str(root)


def texts_of(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_queries_of_texts(spark, folder):
    texts = texts_of(spark, folder)
    found = queries.text_languages(spark, folder).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[row.doc_id] or ""))
    for row in queries.text_toxicity(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and row.predicted == (row.score >= 0.5)
    prints = {r.doc_id: r.fingerprint for r in queries.near_duplicate_texts(spark, folder).collect()}
    assert prints == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in queries.token_counts_by_document(spark, folder).collect():
        assert (row.n_tokens, row.over_limit) == ((n := len(model.encode(texts[row.doc_id] or ""))), n > 4096)
    library = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in queries.token_records(spark, folder).collect():
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    for row in queries.repeated_passages(spark, folder).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert row.n_words == len(own) and (row.n_removed or row.kept_sha256 == hashlib.sha256(" ".join(own).encode()).hexdigest())


def test_query_of_highest_products(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 200 or vec_id = 250").collect()
    cut = lambda x: max(-queries.LARGEST, min(queries.LARGEST, int(np.floor(x * 256))))
    vectors = {r.vec_id: [cut(x) for x in r.embedding] for r in rows}
    want = set()
    for q in vectors:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:5]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, queries.highest_products(spark, folder).collect())) == want


def test_lists_are_read_in_part():
    rng = np.random.default_rng(9)
    base = rng.normal(size=(4, 16))
    vectors = np.floor(256 * np.concatenate([b + rng.normal(scale=0.2, size=(200, 16)) for b in base])).astype(np.int64)
    lists = top_k.SortedLists(np.arange(len(vectors)), vectors)
    for q in range(0, len(vectors), 40):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        assert lists.best(q, vectors[q], 5) == [(i, scores[i]) for i in want]
    assert lists.read / lists.asked < 1


def test_words_of_any_marks_have_the_ids_of_the_library():
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(10)
    ids, library = WordIds(read_file(path), "<u2", most=50), tokenizers.Tokenizer.from_file(path)
    for _ in range(3000):
        text = "".join(rng.choice("aBcst'’.%)(<|>-_09é½ ́Σ") for _ in range(rng.randint(1, 12)))
        assert np.frombuffer(ids.ids_of(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_stage_takes_odd_rows(spark, folder):
    docs = queries.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:4]:
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, folder)
            assert kept.columns == docs.columns
            assert kept.count() <= 3 * rows.count()
    assert queries.without_near_duplicates(docs).where("doc_id = 20").count() == 1
    # Rows that share an id are mixed like others, and don't multiply.
    assert queries.mixed_sources(docs).where("doc_id = 20").count() <= 3 * 3
    few = docs.where("doc_id in (19, 20)").withColumn("source", F.lit("one"))
    assert abs(queries.mixed_sources(few).count() - 4) <= 1
    assert corpus_pipeline.STAGES[4][1](spark, docs.limit(0), folder).count() == 0


def test_nothing_to_learn_from(spark, folder):
    docs = queries.table(spark, folder, "documents")
    for toxic in (0, 1):
        labels = docs.select("doc_id", F.lit(toxic).alias("toxic"))
        assert queries.without_toxic(docs, labels).count() == docs.count()
    assert toxicity.train(docs.limit(0), docs.select("doc_id", F.lit(1).alias("toxic"))) == toxicity.NOTHING_TOXIC
    language = languages.recogniser(spark, *languages.train(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert docs.select(language("text").alias("x")).distinct().collect()[0].x.lang_pred == "und"
