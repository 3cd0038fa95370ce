"""The corpus jobs with their production parameters, over the tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm import archives, caps, languages, manifest, mixing, records, repeats, segmentations, simhash, token_counts, top_k, toxicity, tries
from triagelake.llm.vocabulary import tokenizer_file
from triagelake.session import configure, work_root

#: Rows and bytes of text that Spark hands to a Python task at once.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "250", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

#: The largest component of a vector, in 256ths.
LARGEST = (1 << 24) - 1


def prepared(frame: DataFrame) -> DataFrame:
    """The same rows, in a session set up for these jobs."""
    spark = configure(frame.sparkSession)
    for key, value in BATCHES.items():
        spark.conf.set(key, value)
    return frame


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepared(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and read all back by way of the capture index."""
    folder = work_root(spark, "archives")
    pages = table(spark, tables_dir, "pages")
    # The pages carry no time of capture.
    archives.write_archives(pages, folder, captured_at=dt.datetime(2026, 1, 1), revisit_from_bytes=0)
    found = archives.read_records(archives.look_up(pages.select("url"), folder), folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files and describe what they hold."""
    folder = work_root(spark, "token-records")
    documents = table(spark, tables_dir, "documents")
    index = records.write_token_records(documents, tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return records.digest_token_records(index, folder).select(
        "doc_id", "start", F.col("digest.n_tokens").alias("n_tokens"), F.col("digest.crc32").alias("ids_crc32")
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those within two bits of each other."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2 and 3 by turns takes of every document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), cap=3)
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).drop("copies")


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector.

    Components count in 256ths, rounded down; those of 2**16 and more in size count
    as that, so that sums stay exact.  Vectors that are null or hold null, infinite or
    undefined components take no part.
    """

    def in_256ths(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * 256), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    whole = table(spark, tables_dir, "embeddings").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    whole = whole.select("vec_id", F.transform("embedding", in_256ths).alias("vector"))
    return top_k.top_inner_products(whole, whole.where("vec_id % 50 = 0"), k=5)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings of one label with a cosine of 0.98 or more; one of each group is kept."""
    found = caps.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _fold(parts: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with models that have not seen a quarter of them."""
    documents = table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    language = languages.recogniser(spark, *languages.train(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), language("text").alias("found")).select("doc_id", "held_out", "found.*")


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that has not seen a fifth of them."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    weights = toxicity.train(documents.where(~held_out), labels.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), toxicity.scorer(spark, weights)("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, as token ids."""
    return segmented(table(spark, tables_dir, "documents"))


def segmented(documents: DataFrame) -> DataFrame:
    return segmentations.sample_segmentations(documents, tokenizer_file("piece_bpe_32k.model"), most=2)


def in_known_language(documents: DataFrame) -> DataFrame:
    """Documents whose text fits one of the languages that their ``lang`` column names."""
    language = languages.recogniser(documents.sparkSession, *languages.train(documents))
    return documents.where(language("text")["accepted"])


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` finds less than even odds for."""
    return documents.where(toxicity.scorer(documents.sparkSession, toxicity.train(documents, labels))("text") < 0.5)


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group within two bits of each other."""
    return simhash.drop_near_duplicates(documents, shingle_words=3, max_distance=2)


def mixed_sources(documents: DataFrame) -> DataFrame:
    """The documents as often as a mix with weights 1, 2 and 3 by turns takes them."""
    return mixing.mixed_documents(documents, cap=3)


def manifest_check(documents: DataFrame, height: int = manifest.HEIGHT) -> DataFrame:
    """Build the manifest of ``documents`` and check the texts in their column ``received`` against it."""
    first = ["doc_id", "source", "lang", "n_chars"]
    leaves = prepared(documents).select(
        "doc_id", "source", manifest.record_digest([*first, "text"]).alias("leaf"), manifest.record_digest([*first, "received"]).alias("as_received")
    )
    checked = manifest.with_proofs(leaves, "source", "doc_id", height).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), manifest.folded("as_received").alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """What conversations share from their first turn on: one row for each distinct beginning."""
    return tries.prefix_trie(prepared(conversations))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses when passages stay only where they stand first, and a digest of the rest."""
    kept = repeats.without_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
