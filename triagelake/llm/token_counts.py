"""Token counts of documents without shuffling their words.

Two tiers of word lengths serve each task: a table of the corpus's frequent
pre-tokens, encoded once and broadcast, and a cache of everything else, which
the task's process fills as it meets new words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.picks import low_hash
from triagelake.llm.vocabulary import PieceCounts, loaded, read_file

#: Documents from which the frequent words are taken.
SAMPLED = 5_000


def frequent_words(documents: DataFrame, most: int = 65_536, sampled: int = SAMPLED) -> list[str]:
    """The ``most`` frequent pre-tokens in a sample of about ``sampled`` texts, picked by a hash of ``doc_id``.

    The sample bounds what is read into the table, however large the corpus is.
    Words that it misses are encoded where they are met.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(PieceCounts.split(text.as_py() or ""))
        best = [(word, n) for word, n in counts.most_common(most) if "\0" not in word]
        if best:
            words, numbers = zip(*best, strict=True)
            yield pa.record_batch([pa.array([words], pa.list_(pa.string())), pa.array([numbers], pa.list_(pa.int64()))], ["words", "n"])

    sample = documents.select("doc_id", "text").where(low_hash(F.xxhash64("doc_id", F.lit(4)), sampled, F.lit(documents.count())))
    counts: Counter[str] = Counter()
    # Few tasks, so that frequent words are counted together.
    for row in sample.select("text").repartition(4).mapInArrow(run, "words array<string>, n array<long>").collect():
        counts.update(dict(zip(row.words, row.n, strict=True)))
    return [word for word, n in sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:most] if n > 1]


def count_tokens(documents: DataFrame, model_path: str, frequent: int = 65_536) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row under a sentencepiece BPE model.

    Counts equal those of the library over whole texts, without begin or end
    tokens; null texts count as empty.  ``frequent`` bounds the broadcast table.
    """
    content = read_file(model_path)
    counter = PieceCounts(content)
    if not counter.separable():
        raise ValueError(f"{model_path} has pieces that span words; count with the library itself")
    words = frequent_words(documents, frequent)
    counter.learn([words])
    table = documents.sparkSession.sparkContext.broadcast((content, {word: counter[word] for word in words}))
    name = ("piece counts", hash(content), hash(tuple(words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = loaded(name, lambda: PieceCounts(*table.value))
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            words = [*map(PieceCounts.split, texts)]
            lengths.learn(words)
            tokens = [sum(map(lengths.__getitem__, each)) for each in words]
            sizes = [len(text.encode()) for text in texts]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
