"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes the documents that the one before kept, reread from Parquet,
and returns those that it keeps, with the same columns; the last returns token
ids.  ``run`` applies all of them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagelake.llm import queries
from triagelake.session import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no known language fits."""
    return queries.in_known_language(queries.prepared(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a classifier learnt from the labelled ones finds toxic."""
    return queries.without_toxic(queries.prepared(docs), queries.table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return queries.without_near_duplicates(queries.prepared(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return queries.mixed_sources(queries.prepared(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct random segmentations of each text, as token ids."""
    return queries.segmented(queries.prepared(docs))


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("SimHash near-dedup", one_of_each),
    ("mixing to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus of ``sf_dir`` after all stages."""
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = staged(docs, f"stage-{number}")
    return docs
