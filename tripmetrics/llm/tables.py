"""How the corpus operators read documents and run Python over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.llm.arrays import slices
from tripmetrics.sources.tables import table_path


BATCH_ROWS = 1000
BATCH_BYTES = 4_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder of corpus tables."""
    return spark.read.parquet(table_path(data_dir, name))


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of at most ``BATCH_ROWS`` rows and about ``BATCH_BYTES``.

    This holds from now on in the session. Documents are long rows: the default of
    10,000 would hold several times more text in every worker than it works on at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_texts(docs: DataFrame, columns: dict[str, str], compute: Callable[[list[str | None]], dict],
              keep: Sequence[str] = ("doc_id",), text: str = "text", max_rows: int = 1000) -> DataFrame:
    """Add ``columns`` (name to type) that ``compute`` derives from the texts, beside the kept columns.

    ``compute`` gets the texts of a slice of bounded size and returns one list or
    array per new column. A kept column named like a new one gives way to it.
    """
    bound_batches(docs.sparkSession)
    keep = [c for c in keep if c not in columns]
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in columns.items()]
    schema = T.StructType([*[docs.schema[c] for c in keep], *added])

    source = text if text in keep else "__text"  # a kept text travels once

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for part in slices(batch, source, max_rows=max_rows):
                found = compute(part.column(source).to_pylist())
                new = [pa.array(found[f.name], kind) for f, kind in zip(added, kinds)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], *new], names=schema.names)

    needed = [*keep] if source == text else [*keep, F.col(text).alias(source)]
    return docs.select(*needed).mapInArrow(run, schema)


def fold_of(doc_id, folds: int):
    """A stable fold number from a document's id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` documents of each label value, as (text, label), chosen by a hash of their id.

    Labels are NULL-free and one per document afterwards (the largest, where
    rows disagree). The bound keeps the sample, and what is fitted on it, of one
    size however large the tables are, so its ids may be broadcast.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = F.lit(0.0)
    for row in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == row["label"], min(1.0, per_class / row["count"])).otherwise(share)
    at = F.xxhash64(F.lit("sample"), "doc_id").cast("double") / 2.0**64 + 0.5
    picked = F.broadcast(known.where(at < share))
    return (docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["doc_id"])
            .select("text", "label"))
