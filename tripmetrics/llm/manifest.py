"""A Merkle manifest of a dataset: one root for all rows, and for every row the witness that ties it to the root.

Rows are appended to a tree in the order of their ids, one tree per part of the
dataset (a language). A task appends an aligned block of rows, one after the other:
two subtrees of equal height are joined as soon as both are complete, and each then
extends the witnesses of the other's rows. The roots of the blocks are appended to the
next tree in the same way, and so on, until one root per part is left; the roots of the
parts are appended last. No task ever sees more than one block.

Every digest is the lowercase hex SHA-256 of a text. An inner node is the digest of its
children's digests, joined; a node without a sibling is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.llm.order import numbered
from tripmetrics.llm.tables import read
from tripmetrics.session import job_folder, stored_once

# Rows appended by one task at a time are 2 to this power.
BLOCK_HEIGHT = 10
BLOCK = 1 << BLOCK_HEIGHT

STEP = "struct<before: string, after: string>"
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Iterable[str | Column]) -> Column:
    """The digest of a row: of ``-`` for each null, else the value's UTF-8 length, a colon and the value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Subtree:
    """A complete subtree: its height, its root and the leaves it spans."""

    __slots__ = ("height", "root", "first", "end")

    def __init__(self, height: int, root: str, first: int, end: int):
        self.height, self.root, self.first, self.end = height, root, first, end


def append_leaves(leaves: Sequence[str], height: int = 0) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append ``leaves`` (one at least) to an empty tree; gives its root and each leaf's witness.

    A witness lists, from the leaf upwards, the digests before and after the node on its
    way to the root (empty where there is none). A tree lower than ``height`` is raised to it.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in leaves]
    open_: list[Subtree] = []

    def extend(tree: Subtree, before: str, after: str) -> None:
        step = (before, after)
        for witness in witnesses[tree.first:tree.end]:
            witness.append(step)

    def join_last_two() -> None:
        right, left = open_.pop(), open_.pop()
        extend(left, "", right.root)
        extend(right, left.root, "")
        open_.append(Subtree(left.height + 1, digest(left.root + right.root), left.first, right.end))

    def twins() -> bool:
        return len(open_) > 1 and open_[-1].height == open_[-2].height

    for place, leaf in enumerate(leaves):
        open_.append(Subtree(0, leaf, place, place + 1))
        while twins():
            join_last_two()
    while len(open_) > 1 or open_[0].height < height:
        if twins():
            join_last_two()
        else:  # nothing will follow the last subtree, so it goes up alone
            last = open_[-1]
            extend(last, "", "")
            last.height, last.root = last.height + 1, digest(last.root)
    return open_[0].root, witnesses


def _append_blocks(nodes: DataFrame) -> DataFrame:
    """Append each block of ``nodes`` in a task of its own; adds ``witness`` and the block's ``top``."""
    schema = T.StructType([*nodes.schema, T.StructField("witness", T._parse_datatype_string(f"array<{STEP}>")),
                           T.StructField("top", T.StringType())])
    block_height, block = BLOCK_HEIGHT, BLOCK

    def append(table: pa.Table) -> pa.Table:
        table = table.drop_columns("__block").sort_by("place")
        alone = table.column("nodes")[0].as_py() <= block
        top, witnesses = append_leaves(table.column("digest").to_pylist(), 0 if alone else block_height)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        steps = [[{"before": b, "after": a} for b, a in witness] for witness in witnesses]
        return (table.append_column("witness", pa.array(steps, kind))
                .append_column("top", pa.array([top] * table.num_rows, pa.string())))

    return (nodes.withColumn("__block", F.floor(F.col("place") / block))
            .groupBy("tree", "__block").applyInArrow(append, schema))


def witnesses(nodes: DataFrame, folder: str) -> DataFrame:
    """Add ``witness`` and ``root`` to the nodes of many trees.

    ``nodes`` has ``tree`` (null is a tree, too), ``place`` (from 0 without gaps in each tree),
    ``nodes`` (how many the tree has), ``digest`` and any further columns. Each round is
    written below ``folder`` and has a ``BLOCK``-th of the rows of the one before.
    """
    spark = nodes.sparkSession
    _append_blocks(nodes).write.parquet(folder)
    done = spark.read.parquet(folder)
    given = [F.col(c) for c in nodes.columns]
    if not done.where(F.col("nodes") > BLOCK).head(1):
        return done.select(*given, "witness", F.col("top").alias("root"))
    tops = done.where(F.col("place") % BLOCK == 0).select(
        "tree", F.floor(F.col("place") / BLOCK).alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
        F.col("top").alias("digest"))
    upper = witnesses(tops, f"{folder}-above").select(F.col("tree").alias("__tree"), F.col("place").alias("__place"),
                                                      F.col("witness").alias("__above"), "root")
    return (done.join(upper, F.col("tree").eqNullSafe(F.col("__tree"))
                      & (F.floor(F.col("place") / BLOCK) == F.col("__place")))
            .select(*given, F.concat("witness", "__above").alias("witness"), "root"))


def manifest(rows: DataFrame, part: str, order: Sequence[str], leaf: str) -> DataFrame:
    """Add ``subroot`` (of the row's part), ``root`` (of the dataset) and ``witness`` to every row.

    ``leaf`` names the column of row digests, ``part`` the one that splits the dataset; parts are
    ordered by their name, null first. Rows equal in ``order`` are ordered by their digest, so copies
    of a row are leaves of their own and change no digest by their order. A part of one row has its
    leaf as subroot. An empty table gives an empty result; columns with the new names give way.
    """
    given = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    folder = job_folder(rows.sparkSession, "manifest")
    packed = stored_once(rows.select(F.struct(*given).alias("row"), F.col(part).alias("tree"),
                                     F.col(leaf).alias("digest"), *[F.col(c).alias(f"__by{i}") for i, c in enumerate(order)]))
    by = [f"__by{i}" for i in range(len(order))]
    placed = numbered(packed, ["tree", *by, "digest"]).drop(*by)
    parts = placed.groupBy("tree").agg(F.min("place").alias("__first"), F.count("*").alias("nodes"))
    parts = parts.withColumnRenamed("tree", "__part")
    leaves = placed.join(parts, F.col("tree").eqNullSafe(F.col("__part"))).select(
        "row", "tree", (F.col("place") - F.col("__first")).alias("place"), "nodes", "digest")
    inner = witnesses(leaves, f"{folder}/rows")

    subroots = stored_once(inner.where(F.col("place") == 0).select("tree", F.col("root").alias("digest")))
    tops = numbered(subroots, ["tree"]).select(
        F.lit("").alias("tree"), F.col("tree").alias("part"), "place", F.lit(subroots.count()).alias("nodes"), "digest")
    outer = witnesses(tops, f"{folder}/parts").select("part", F.col("witness").alias("__above"),
                                                      F.col("root").alias("__root"))
    return (inner.join(outer, F.col("tree").eqNullSafe(F.col("part")))
            .select("row.*", F.col("root").alias("subroot"), F.col("__root").alias("root"),
                    F.concat("witness", "__above").alias("witness")))


def folded(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that follows from a row's digest and its witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: str | Column = "witness") -> Column:
    """One digest over all siblings of a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digests and the proof that it belongs to the dataset, checked on partly altered rows.

    Of the documents whose id has a CRC-32 divisible by 7, the check sees a row with one more
    character counted, which must not verify; a null count stays null, and the row verifies.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    seen = [altered if c == "n_chars" else c for c in LEAF_COLUMNS]
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", row_digest(LEAF_COLUMNS).alias("leaf"),
                                                     row_digest(seen).alias("seen"))
    return (manifest(docs, "lang", ["doc_id"], "leaf")
            .select("doc_id", "leaf", "subroot", "root", witness_digest().alias("proof_sha256"),
                    folded("seen").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
