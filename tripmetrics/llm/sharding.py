"""Contiguous shards of equal byte size, from prefix sums over one global order.

Rows are sorted into ranges once. Each range's total gives the bytes before it,
so a row's place among all bytes needs only sums inside its own range, and equal
cuts of the total give shards that are contiguous and differ by about one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.llm.tables import read
from tripmetrics.session import stored_once

SHARDS = 24
ROW_OVERHEAD = 8


def shard_by_bytes(rows: DataFrame, size: str, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0).

    ``order`` sorts the rows; a row belongs to the shard in which its first byte
    falls. A null size counts as 0, rows equal in ``order`` lie side by side, and
    an empty table gives an empty result. Existing columns of these names give way.
    """
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    bytes_ = F.coalesce(F.col(size), F.lit(0)).cast("long")
    # Stored, because the ranges are read three times and must not be drawn anew.
    ranged = stored_once(rows.select(*given, bytes_.alias("__bytes")).repartitionByRange(*order)
                         .withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("__range").agg(F.sum("__bytes").alias("b"), F.count("*").alias("n"))
    # One row per range: small enough for one task and for every executor.
    starts = totals.select("__range", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("__bytes_before"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__rows_before"),
                           F.sum("b").over(Window.partitionBy()).alias("__total"))
    inside = Window.partitionBy("__range").orderBy(*order, "__bytes").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("__bytes_before") + F.sum("__bytes").over(inside) - F.col("__bytes")
    placed = (ranged.join(F.broadcast(starts), "__range")
              .withColumn("__place", F.col("__rows_before") + F.count("*").over(inside) - 1)
              .withColumn("shard", F.least(F.floor(start * shards / F.greatest("__total", F.lit(1))),
                                           F.lit(shards - 1)).cast("int")))
    first = placed.groupBy("shard").agg(F.min("__place").alias("__first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("__place") - F.col("__first"))
            .select(*given, "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot.

    Documents are ordered by a hash of their text, so that a shard is a mixed
    sample of the corpus and copies of a text lie together.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"))
    return shard_by_bytes(rows, "size", ["content", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
