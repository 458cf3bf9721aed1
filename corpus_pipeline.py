"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with
their columns; the last one adds the token ids. ``run`` stores every stage's result as
Parquet below the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.llm import decontamination, near_duplicates, pieces, quality, secrets
from tripmetrics.llm.tables import read
from tripmetrics.session import job_folder


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    return quality.accepted(docs, quality.fit(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, re-parameterised or not."""
    return decontamination.without_contaminated(docs, read(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret found."""
    return secrets.without_secrets(docs, secrets.fit(secrets.labelled_findings(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ids of each text's pieces."""
    return pieces.encode(docs, pieces.Vocabulary.load(), keep=docs.columns)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
