"""Mix sources to target weights: how many words of every document a training mix takes.

Each source gets a budget of words. A document has a fixed hash, and a source gives the
documents whose hash lies below its threshold, so a larger budget only ever adds
documents. The threshold comes from a histogram of words by source and leading digit of
the hash: the digit in which the budget ends is looked into again, by the next digit,
and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.functions.stats import join_on_keys, small_enough
from tripmetrics.llm.order import numbered
from tripmetrics.llm.tables import read
from tripmetrics.session import stored_once

WORD = r"[^\x20\x09-\x0D]+"

# A hash has two digits of this many bits: the budget of a source is met to within the
# documents that share both, one in 16 million.
DIGIT_BITS = 12
DIGITS = 2

# Sources of the mixed documents, in order, weigh this much, over and over.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2
HOT_SOURCE_SALTS = 32


def word_count(text: str | Column) -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: each source's part of ``budget`` by ``weight``, at most ``repeats`` times its ``source_size``.

    What a source cannot give is shared by weight among the others. Every target is the
    smaller of the source's limit and one common level times its weight; the level rises until
    the targets add up. Only two sums per step reach the driver. With a budget above all limits
    every source is at its limit.
    """
    limit = F.col("source_size") * F.lit(float(repeats))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        given, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        risen = (budget - given) / open_weight
        if risen <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = risen


def _digit(level: int) -> Column:
    return F.shiftright("at", DIGIT_BITS * (DIGITS - level)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the sources' columns to their documents; one source may hold most documents."""
    sources, small = small_enough(sources)
    return join_on_keys(rows, F.broadcast(sources) if small else sources, ["source"], "inner",
                        salts=0 if small else HOT_SOURCE_SALTS)


def thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``below`` to the sources: documents whose hash ``at`` is less make up ``rest`` words.

    ``rows`` has ``source``, ``size`` and ``at``. The first pass counts all documents, each
    further one only those of the digit in which the budget ends.
    """
    found = sources.withColumns({"__prefix": F.lit(0).cast("long"), "__left": F.col("rest").cast("double")})
    for level in range(1, DIGITS + 1):
        boundary = _with_source(rows, found.select("source", "__prefix", "__left")).where(
            F.shiftright("at", DIGIT_BITS * (DIGITS - level + 1)) == F.col("__prefix"))
        histogram = boundary.groupBy("source", "__left", _digit(level).alias("digit")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        # The last digit joins the chosen ones if that comes nearer to the budget.
        reached = upto <= F.col("__left") if level < DIGITS else upto - F.col("words") / 2 <= F.col("__left")
        chosen = histogram.withColumn("reached", reached).groupBy("source").agg(
            F.sum(F.when(F.col("reached"), F.col("words"))).alias("__words"),
            F.coalesce(F.min(F.when(~F.col("reached"), F.col("digit"))), F.lit(1 << DIGIT_BITS)).alias("__digit"))
        # A source without documents at the border keeps it where it is.
        found = stored_once(join_on_keys(found, chosen, ["source"]).withColumns({
            "__prefix": F.col("__prefix") * (1 << DIGIT_BITS) + F.coalesce("__digit", F.lit(0)),
            "__left": F.col("__left") - F.coalesce("__words", F.lit(0))}).drop("__digit", "__words"))
    return found.drop("__left").withColumnRenamed("__prefix", "below")


def mix(rows: DataFrame, weights: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words taken, repeats counted) to sized documents.

    ``rows`` has ``source`` (null is a source), ``size`` and ``at`` (the document's hash, of
    ``DIGITS`` digits) and should be stored; ``weights`` has one row per source. The mix holds
    ``share`` times the words of all documents. A source is taken whole as often as its target
    allows, and the rest by threshold, so no document is taken more than ``repeats`` times.
    Documents with equal hashes are taken alike; an empty table gives an empty result.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored_once(join_on_keys(sizes, weights, ["source"], "inner"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    budgets = source_targets(sources, share * total, repeats).withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    chosen = _with_source(rows, thresholds(rows, budgets).select("source", "source_size", "target", "whole", "below"))
    once_more = (F.col("at") < F.col("below")).cast("long")
    return (chosen.withColumn("taken", F.col("size") * (F.col("whole") + once_more)).drop("whole", "below"))


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give the sources, in the order of their names and null last, the ``weights`` over and over."""
    placed = numbered(sources.select("source"), [F.col("source").isNull(), F.col("source")])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    return placed.select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus."""
    at = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - DIGITS * DIGIT_BITS)
    rows = stored_once(read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size"), at.alias("at")))
    weights = cycled_weights(stored_once(rows.select("source").distinct()))
    return mix(rows, weights).select("doc_id", "size", "source_size", "target", "taken")
