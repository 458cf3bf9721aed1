"""Document fingerprints: every word-shingle hash below a fixed fraction of the hash range.

Whether a hash is kept does not depend on the rest of its document, so the
fingerprint of a union is the union of fingerprints, and shares of common hashes
estimate likeness and containment even between documents of very unequal length.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.llm.shingles import once, window_hashes
from tripmetrics.llm.tables import read

WORDS = 5
FRACTION = 1 / 8
ROWS_PER_RANGE = 2000


def sketch(text: Column, words: int = WORDS, fraction: float = FRACTION) -> Column:
    """The sorted distinct hashes below ``fraction`` of the range, or the smallest where none is.

    A text with fewer than ``words`` words is one shingle; null and blank texts
    have no shingles and an empty sketch.
    """
    # Breaks become spaces first, because splitting at one plain character is several times faster.
    spaced = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5), " ")
    hashes = F.transform(F.filter(spaced, lambda w: w != ""), lambda w: F.xxhash64(w))
    empty = F.expr("cast(array() as array<long>)")
    runs = once(hashes, lambda h: F.when(F.size(h) >= words, window_hashes(h, words))
                .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(empty))
    limit = int(-(2**63) + fraction * 2**64)
    # The minimum joins the filtered hashes; where others are kept it is one of them.
    return once(runs, lambda r: F.when(F.size(r) == 0, r).otherwise(
        F.sort_array(F.array_union(F.filter(r, lambda h: h < limit), F.array(F.array_min(r))))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both (Jaccard); 1 for two empty sketches."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has, too; 1 where ``a`` is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    return F.array_sort(F.array_union(a, b))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal numbers with a dot between them."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), ".")


def with_next(docs: DataFrame, key: str, columns: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row gets the first one's.

    Rows are dealt to ranges of ``key`` of about ``rows_per_range`` rows. The first
    row of each range is also copied to the range before, so no order over all rows
    is needed and every row moves once. Null keys come first; rows that repeat a key
    follow each other by the hash of their columns.
    """
    # Ranges go by a rounded key, the order inside them by the key itself: large ids differ by less than rounding.
    rows = docs.select(key, *columns).withColumns({
        "__near": F.coalesce(F.col(key).cast("double"), F.lit(-1e300)), "__at": F.struct(F.col(key).alias("key"))})
    ranges = max(1, rows.count() // rows_per_range)
    cuts = rows.agg(F.percentile_approx("__near", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [])), float("inf")]
    dealt = Bucketizer(splits=splits if len(splits) > 2 else [float("-inf"), 0.0, float("inf")],
                       inputCol="__near", outputCol="__range").transform(rows)
    around = Window.orderBy("__range")
    # One row per range: its first key, and the range before it (the last one before the first).
    firsts = (dealt.groupBy("__range").agg(F.min("__at").alias("__at"))
              .select("__range", "__at", F.coalesce(F.lag("__range").over(around),
                                                    F.max("__range").over(Window.partitionBy())).alias("__before")))
    copied = (dealt.join(F.broadcast(firsts), ["__range", "__at"], "left")
              .withColumn("__place", F.explode(F.expr(
                  "if(__before is null, array(struct(__range as r, false as copy)),"
                  " array(struct(__range as r, false as copy), struct(__before as r, true as copy)))")))
              .withColumn("__tie", F.xxhash64(*columns)))
    order = Window.partitionBy("__place.r").orderBy("__place.copy", "__at", "__tie")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return copied.select(key, *columns, "__place", *following).where(~F.col("__place.copy")).drop("__place")


def fingerprint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its last quarter replaced.

    The last quarter of the characters gives way to the beginning of the next
    document; the next document itself is compared, too, as an unrelated text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    return (pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "sketch",
                         "next_sketch")
            .withColumn("edited_sketch", sketch(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("sketch")).alias("fingerprint"),
                    as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
