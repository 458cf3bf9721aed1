"""Near duplicates: SuperMinHash signatures, banding, exact comparison and union-find grouping.

1. Every text becomes a signature; texts with equal shingle sets share one key from here on.
2. Keys that agree in a whole band of their signatures meet in a bucket. All members
   of a bucket go to the group of the bucket's smallest key.
3. Each group compares full shingle sets, in blocks of bounded size. Members that are
   linked to the group's centre need no comparison with each other, and only links
   that join something leave the task, never pairs.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.stats import bounded_broadcast
from tripmetrics.llm.arrays import mix
from tripmetrics.llm.minhash import bands, shingle_sets, superminhash
from tripmetrics.llm.tables import map_texts, read
from tripmetrics.session import stored_once

WORDS = 5
LIKENESS_PERCENT = 80
# 25 bands of 5 values miss a pair of likeness 0.8 about once in 20,000.
BANDS, BAND_ROWS = 25, 5
BLOCK_SHINGLES = 400_000


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that two texts share if their shingle sets are equal; empty for an empty set."""
    if not len(shingles):
        return b""
    halves = [mix(shingles + np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)]
    return np.array(halves, ">u8").tobytes()


def signatures(docs: DataFrame, words: int = WORDS, keep=("doc_id",)) -> DataFrame:
    """The kept columns with ``n_shingles``, ``set_key`` and ``bands`` (none for a text without words)."""

    def sign(texts):
        sets = shingle_sets(texts, words)
        return {"n_shingles": [len(s) for s in sets], "set_key": [set_key(s) for s in sets],
                "bands": [bands(superminhash(s, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64) if len(s) else []
                          for s in sets]}

    return map_texts(docs, {"n_shingles": "long", "set_key": "binary", "bands": "array<long>"}, sign, keep)


def links_in(sets: list[np.ndarray], centre: int, percent: int) -> list[int]:
    """For each set the lowest-numbered one it is connected with, by links of at least ``percent``."""
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    shingle, column, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[column] > 1  # a shingle of one set alone is in no intersection
    column, owner = column[common], owner[common]
    number = np.cumsum(times > 1) - 1
    column = number[column]

    def linked(rows: np.ndarray) -> np.ndarray:
        shared = np.zeros((len(rows), len(sets)), np.float32)
        place = np.full(len(sets), -1)
        place[rows] = np.arange(len(rows))
        for start in range(0, int(column.max(initial=-1)) + 1, 2048):
            here = (column >= start) & (column < start + 2048)
            part = np.zeros((len(sets), 2048), np.float32)
            part[owner[here], column[here] - start] = 1
            shared += part[rows] @ part.T
        shared = np.rint(shared).astype(np.int64)
        return 100 * shared >= percent * (size[rows][:, None] + size[None, :] - shared)

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    near = linked(np.array([centre]))[0]
    near[centre] = True
    for i in np.flatnonzero(near):
        parent[max(root(i), root(centre))] = min(root(i), root(centre))
    rest = np.flatnonzero(~near)
    for at in range(0, len(rest), 256):
        rows = rest[at:at + 256]
        for i, others in zip(rows, linked(rows)):
            for j in np.flatnonzero(others):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


def exact_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the near duplicates within each group of ``members`` (centre, set_key, n).

    A group whose sets are too large for one task is dealt to blocks, and every
    two blocks meet in one task together with the centre.
    """
    blocks = members.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("set_key") == F.col("centre"), F.expr(
        "flatten(transform(sequence(0, blocks - 1), i -> transform(sequence(i, blocks - 1), j -> struct(i, j))))")
    ).otherwise(F.expr("transform(sequence(0, blocks - 1), k -> struct(least(k, own) as i, greatest(k, own) as j))"))
    dealt = (members.join(blocks, "centre").withColumn("own", own)
             .select("centre", "set_key", F.explode(pairs).alias("task")).join(sets, "set_key"))

    def compare(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_pylist()
        order = sorted(range(len(keys)), key=keys.__getitem__)
        found = table["shingles"]
        roots = links_in([np.frombuffer(found[i].as_py(), np.uint64) for i in order],
                         next((n for n, i in enumerate(order) if keys[i] == table["centre"][0].as_py()), 0), percent)
        links = [(keys[order[r]], keys[order[n]]) for n, r in enumerate(roots) if r != n]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()),
                         "b": pa.array([b for _, b in links], pa.binary())})

    return dealt.groupBy("centre", "task").applyInArrow(compare, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (a, b): the smallest node it is connected with.

    Alternating star contraction: each round hangs neighbours under the smallest
    node around, so the number of rounds grows with the logarithm of the longest chain.
    """
    up = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    edges = stored_once(links.where(F.col("a") != F.col("b")).select(*up).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_003)).first()
        if now == state:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select(F.col("to"), F.col("to"))).distinct()
        state = now
        around = edges.union(edges.select("to", "node"))
        least = around.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = (around.where(F.col("to") > F.col("node")).join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        root = large.groupBy("node").agg(F.min("to").alias("least"))
        edges = stored_once(large.join(root, "node").where(F.col("to") != F.col("least"))
                            .select(F.col("to").alias("node"), F.col("least").alias("to"))
                            .union(root).distinct())


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = LIKENESS_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id of its group), kept.

    Two documents are linked if their sets of ``words``-word shingles have a
    likeness (Jaccard) of ``percent`` or more; a group is all that links reach. Null,
    empty and blank texts have no shingles and are linked with nothing. Repeated
    rows stay and share a group. A null id never stands for a group with other ids.
    """
    signed = stored_once(signatures(docs, words))
    nodes = (signed.where(F.col("n_shingles") > 0).groupBy("set_key")
             .agg(F.min_by("bands", F.lit(0)).alias("bands"), F.first("n_shingles").alias("n_shingles"),
                  F.min("doc_id").alias("doc_id")))
    banded = nodes.select("set_key", "n_shingles", F.explode("bands").alias("band"))
    centres = (banded.groupBy("band").agg(F.min("set_key").alias("centre"), F.count("*").alias("n"))
               .where(F.col("n") > 1).drop("n"))
    members = stored_once(banded.join(centres, "band").select("centre", "set_key", "n_shingles").distinct())

    near = members.select("set_key").distinct()
    wanted = bounded_broadcast(nodes.join(near, "set_key").select("doc_id").distinct())

    def full(texts):
        sets = shingle_sets(texts, words)
        return {"set_key": [set_key(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    sets = map_texts(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"),
                     {"set_key": "binary", "shingles": "binary"}, full, keep=()).dropDuplicates(["set_key"])
    grouped = components(exact_links(members, sets, percent))
    named = (grouped.join(nodes.select("set_key", "doc_id"), grouped["node"] == nodes["set_key"])
             .select("set_key", "component", "doc_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Copies of one text share a key without any link; their smallest id comes from ``nodes``.
    label = (nodes.select("set_key", F.col("doc_id").alias("own"))
             .join(named.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
             .select("set_key", F.coalesce("component_id", "own").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_key").join(label, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = LIKENESS_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, once."""
    dropped = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(*docs.columns)
    return left


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, on two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"), words=2)
