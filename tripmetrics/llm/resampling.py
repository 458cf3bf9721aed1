"""Choose documents that resemble a target set: importance resampling on hashed words and word pairs.

Words and pairs fall into a fixed number of buckets by their CRC-32. A bucket that is
more frequent in the target than in the corpus speaks for a document, and the documents
with the best means plus random noise are drawn, so the choice follows the target's
distribution instead of repeating its most typical texts.

Texts are taken apart as bytes: one table lower-cases A-Z and blanks what separates words,
``bytes.split`` yields the words, and the CRC-32 of a pair goes on from that of its first word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import slices
from tripmetrics.llm.order import numbered
from tripmetrics.llm.tables import bound_batches, map_texts, read
from tripmetrics.session import stored_once

BUCKETS = 10_000
SEED = 7
PERCENT = 25
MIN_WORDS = 20

# Lower-cases A-Z, keeps a-z, 0-9 and every byte of a longer UTF-8 sequence, and blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def word_hashes(text: str | None) -> tuple[list[int], Iterator[int]]:
    """The CRC-32 of each word of a text, and of each two neighbouring words joined by a space."""
    words = (text or "").encode("utf-8").translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    return single, map(crc32, words[1:], map(crc32, repeat(b" "), single))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket.

    A task keeps one counter of ``BUCKETS`` numbers; their sum is all that reaches the driver.
    """
    bound_batches(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[int] = Counter()
        for batch in batches:
            for part in slices(batch):
                hashes: Counter[int] = Counter()
                for value in part.column("text").to_pylist():
                    single, pairs = word_hashes(value)
                    hashes.update(single)
                    hashes.update(pairs)
                for value, n in hashes.items():
                    totals[value % BUCKETS] += n
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(totals.values(), pa.int64())],
                                         names=["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its share in the target over that in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = ((t + 1) * (s.sum() + BUCKETS)) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, keep: list[str]) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean gain of the features, rounded down; none: 0)."""

    def weigh(texts: list[str | None]) -> dict[str, list[int]]:
        found: dict[str, list[int]] = {"n_words": [], "n_features": [], "weight": []}
        for text in texts:
            single, pairs = word_hashes(text)
            words = len(single)
            single.extend(pairs)
            total = int(gains[np.array(single, np.int64) % BUCKETS].sum())
            found["n_words"].append(words)
            found["n_features"].append(len(single))
            found["weight"].append(total // len(single) if single else 0)
        return found

    return map_texts(docs, {"n_words": "long", "n_features": "long", "weight": "long"}, weigh, keep=keep)


def noise(doc_id: str | Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn ones (others: null).

    ``percent`` of the documents with ``min_words`` words at least are drawn, best score first and
    smaller id first among equals. Null and empty texts have weight 0 and are never drawn; a document
    without an id has no score and comes last. Repeated rows are drawn one by one. An empty table gives
    an empty result, and an empty target speaks for buckets that are rare in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored_once(weighted(docs, gains, ["doc_id"])
                         .withColumn("score", (F.col("weight") + noise("doc_id", seed)).cast("long"))
                         .withColumn("__short", F.col("n_words") < min_words))
    drawn = scored.where(~F.col("__short")).count() * percent // 100
    placed = numbered(scored, ["__short", F.col("score").desc_nulls_last(), "doc_id"])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents towards the language of the benchmark's items."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
