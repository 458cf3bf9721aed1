"""Gradient-boosted regression trees over rows that Spark spreads over tasks.

Rows are kept as blocks of small bin numbers. For each level of a tree every block sums residuals
per node, feature and bin; from the sums of all blocks follow the splits. Residuals are summed as
whole numbers and rows are drawn by a hash of their values, so neither their order nor their spread
changes the trees. Rows that fit one block are boosted inside one task, since thousands of jobs
would take far longer than their work; more rows take one short job per level. These jobs read the
blocks from files, as passing all rows from Spark to Python for each level would take most of the time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.session import job_folder

# Every tree is complete: node k has the children 2k + 1 and 2k + 2, and a node that is not split
# passes all its rows to the left. A row goes right where its feature exceeds the threshold.
TREES = "tree int, feature array<int>, threshold array<double>, gain array<double>, value array<double>"

ROWS_PER_BLOCK = 500_000
BATCHES_PER_BLOCK = 20  # of at most 10,000 rows each, by Spark's default
ROWS_PER_FILE = 200_000
TREES_PER_LINEAGE = 100
CELLS_PER_NODE = 2048  # sums that stay in a processor's cache
MISSING = 0  # the bin of missing values, below all others


def bin_edges(rows: DataFrame, columns: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per column the upper bounds of all bins but the last: its quantiles over all rows."""
    shares = np.linspace(0, 1, bins).tolist()
    return [np.unique(q)[:-1] for q in rows.approxQuantile(list(columns), shares, 0.1 / bins)]


def joint_features(sizes: np.ndarray) -> list[list[int]]:
    """Groups of features whose bins have few combinations, so that rows are summed once per group."""
    groups, cells = [], CELLS_PER_NODE
    for i in np.argsort(sizes, kind="stable").tolist():
        cells *= int(sizes[i])
        if cells > CELLS_PER_NODE:
            groups.append([])
            cells = int(sizes[i])
        groups[-1].append(i)
    return groups


class Block:
    """Some rows: a bin number per feature, the residual in whole units, and a hash."""

    def __init__(self, codes: np.ndarray, residual: np.ndarray, row_hash: np.ndarray, joint: np.ndarray | None = None):
        self.codes, self.residual, self.row_hash, self.joint = codes, residual, row_hash, joint
        self.level, self.node, self.sample = 0, np.zeros(residual.size, np.uint16), None

    def __reduce__(self):
        return Block, (self.codes, self.residual, self.row_hash)

    def cells(self, sizes: np.ndarray) -> np.ndarray:
        """Each row's combination of bins, as a number per group of ``joint_features``; the same for all trees."""
        if self.joint is None:
            groups = joint_features(sizes)
            self.joint = np.zeros((len(groups), self.residual.size), np.uint16)
            for cell, group in zip(self.joint, groups):
                for feature in group:
                    cell *= np.uint16(sizes[feature])
                    cell += self.codes[feature]
        return self.joint

    def drawn(self, key: int, share: float) -> np.ndarray:
        """Whether the tree with this key learns from a row."""
        if self.sample is None:
            mixed = self.row_hash ^ np.uint64(key)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            self.sample = (mixed >> np.uint64(11)) < share * 2.0**53
        return self.sample

    def nodes(self, splits: list) -> np.ndarray:
        """The node that each row reaches below the levels of ``splits``, which only grow until ``after``."""
        for feature, cut, _ in splits[self.level:]:
            right = np.zeros(self.node.size, bool)
            for k, (f, c) in enumerate(zip(feature, cut)):
                right |= (self.node == k) & (self.codes[f] > c)
            self.node = 2 * self.node + right
        self.level = len(splits)
        return self.node

    def sums(self, splits: list, wanted: np.ndarray, used: np.ndarray, key: int, share: float, sizes: np.ndarray,
             bins: int) -> np.ndarray:
        """Number of drawn rows and sum of their residuals per used feature and bin, for one ``wanted`` node of each pair."""
        node, pairs = self.nodes(splits), -(-wanted.size // 2)
        rows = np.flatnonzero(self.drawn(key, share) & wanted[node])
        pair, residual = (node[rows] // 2).astype(np.intp), self.residual[rows].astype(float)
        out, place = np.zeros((2, pairs, used.size, bins)), {f: i for i, f in enumerate(used.tolist())}
        for group, joint in zip(joint_features(sizes), self.cells(sizes)):
            if place.keys().isdisjoint(group):
                continue
            shape = (pairs, *sizes[group].tolist())
            cells = int(np.prod(shape[1:]))
            cell = pair * cells + joint[rows]
            for kind, weights in enumerate((None, residual)):
                table = np.bincount(cell, weights, pairs * cells).reshape(shape)
                for axis, feature in enumerate(group, 1):
                    if feature in place:
                        others = tuple(a for a in range(1, len(shape)) if a != axis)
                        out[kind, :, place[feature], :shape[axis]] = table.sum(others)
        return out

    def after(self, splits: list, value: np.ndarray) -> Block:
        """The rows with what a tree leaves of their residuals."""
        return Block(self.codes, self.residual - value.astype(np.int32)[self.nodes(splits)], self.row_hash, self.joint)


class SpreadBlocks:
    """The same two steps over the blocks of an RDD.

    The residuals follow from the first blocks and the trees since. Deriving them anew from
    time to time keeps the lineage short, without a stored copy of the rows for each time.
    """

    def __init__(self, first: RDD):
        self.first = self.blocks = first.persist(StorageLevel.MEMORY_AND_DISK)
        self.trees, self.old = [], []

    def sums(self, *settings) -> np.ndarray:
        total = self.blocks.map(lambda block: block.sums(*settings)).reduce(np.add)
        while self.old:
            self.old.pop().unpersist()
        return total

    def after(self, splits: list, value: np.ndarray) -> SpreadBlocks:
        self.trees.append((splits, value))
        anew = len(self.trees) % TREES_PER_LINEAGE == 0
        source, trees = (self.first, [*self.trees]) if anew else (self.blocks, self.trees[-1:])
        if self.blocks is not self.first:
            self.old.append(self.blocks)
        self.blocks = source.map(lambda block: reduce(lambda b, tree: b.after(*tree), trees, block)).persist(
            StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        for blocks in (self.first, self.blocks, *self.old):
            blocks.unpersist()


def shared_folder(spark: SparkSession) -> str | None:
    """A new folder that all tasks reach as plain files; None if the checkpoint root is in another kind of store."""
    folder = urlparse(job_folder(spark, "blocks"))
    if folder.scheme not in ("", "file"):
        return None
    os.makedirs(path := unquote(folder.path))
    return path


class StoredBlocks:
    """The same two steps over blocks in files of a ``shared_folder``.

    Tasks map the files into memory. Only residuals change: the first sums of a tree also write what
    the tree before has left of them, to new files, so that a repeated task finds what it read before.
    """

    def __init__(self, spark: SparkSession, folder: str, names: list[str]):
        self.folder, self.names, self.trees, self.last = folder, names, 0, None
        self.tasks = spark.sparkContext.parallelize(names, min(len(names), spark.sparkContext.defaultParallelism))

    @staticmethod
    def store(folder: str, block: Block, sizes: np.ndarray) -> str:
        name = uuid.uuid4().hex
        for part, values in (("codes", block.codes), ("hash", block.row_hash), ("joint", block.cells(sizes)), (0, block.residual)):
            np.save(f"{folder}/{name}-{part}.npy", values)
        return name

    def sums(self, splits: list, *settings) -> np.ndarray:
        folder, trees, last = self.folder, self.trees, self.last

        def summed(name: str) -> np.ndarray:
            codes, row_hash, joint, residual = (
                np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r") for part in ("codes", "hash", "joint", trees))
            block = Block(codes, residual, row_hash, joint)
            if last:
                block = block.after(*last)
                np.save(new := f"{folder}/{uuid.uuid4().hex}.npy", block.residual)
                os.replace(new, f"{folder}/{name}-{trees + 1}.npy")
            return block.sums(splits, *settings)

        total = self.tasks.map(summed).reduce(np.add)
        if last:
            self.remove(trees)
            self.trees, self.last = trees + 1, None
        return total

    def after(self, splits: list, value: np.ndarray) -> StoredBlocks:
        self.last = (splits, value)
        return self

    def remove(self, *parts) -> None:
        for name in self.names:
            for part in parts:
                os.remove(f"{self.folder}/{name}-{part}.npy")

    def release(self) -> None:
        self.remove("codes", "hash", "joint", self.trees)


def grow_trees(rows: Block | SpreadBlocks | StoredBlocks, sizes: np.ndarray, params: dict) -> Iterator[tuple]:
    """Each tree as (feature, bin, gain) per node and, in whole units, the value per leaf; ``sizes`` are bins per feature."""
    features, bins, least = sizes.size, params["maxBins"] + 1, max(params["minInstancesPerNode"], 1)
    for tree in range(params["maxIter"]):
        rng = np.random.default_rng([params["seed"], tree])
        used = np.sort(rng.permutation(features)[:int(np.ceil(float(params["featureSubsetStrategy"]) * features))])
        key, splits, wanted = int(rng.integers(2**63)), [], np.array([True])
        for nodes in 2 ** np.arange(params["maxDepth"]):
            counted = rows.sums(splits, wanted, used, key, params["subsamplingRate"], sizes, bins)
            if splits:  # the other node of each pair has what is left of their parent
                total = np.where(wanted.reshape(-1, 2)[:, :, None, None], counted[:, :, None], (total - counted)[:, :, None])
                total = total.reshape(2, nodes, used.size, bins)
            else:
                total = counted
            left = total.cumsum(-1)
            whole = left[..., -1:]
            right = whole - left
            score = [s[1] ** 2 / np.maximum(s[0], 1) for s in (left, right, whole)]
            gain = np.where(np.minimum(left[0], right[0]) >= least, score[0] + score[1] - score[2], 0).reshape(nodes, -1)
            best = np.where(gain.max(1) > 0, gain.argmax(1), bins - 1)  # the last bin: all rows go left
            at = (slice(None), np.arange(nodes), best // bins, best % bins)
            splits.append((used[best // bins], best % bins, gain[at[1], best]))
            fewer = left[at][0] < right[at][0]
            wanted = np.stack([fewer, ~fewer], -1).reshape(-1)
        count, summed = np.stack([left[at], right[at]], -1).reshape(2, -1)
        value = np.rint(params["stepSize"] * summed / np.maximum(count, 1)).astype(np.int64)
        rows = rows.after(splits, value)
        yield *map(np.concatenate, zip(*splits)), value


def spread_blocks(rows: DataFrame, block: Callable[[list], Block], features: int) -> SpreadBlocks:
    """The rows as an RDD of blocks, each made by ``block`` from some Arrow batches."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := [*islice(batches, BATCHES_PER_BLOCK)]:
            b = block(some)
            yield pa.RecordBatch.from_pydict({"codes": [b.codes.tobytes()], "residual": [b.residual.tobytes()], "hash": [b.row_hash.tobytes()]})

    def unpacked(row) -> Block:
        return Block(np.frombuffer(row[0], np.uint8).reshape(features, -1), np.frombuffer(row[1], np.int32), np.frombuffer(row[2], np.uint64))

    return SpreadBlocks(rows.mapInArrow(packed, "codes binary, residual binary, hash binary").rdd.map(unpacked))


def fit_trees(rows: DataFrame, features: Sequence[str], label: str, params: dict) -> list[dict]:
    """Trees (rows of ``TREES``) fitted to all ``rows`` with a label; NULL features are allowed."""
    columns = [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    known = rows.where(F.col(label).isNotNull()).select(
        *columns, F.col(label).cast("double").alias("label"), F.xxhash64(*rows.columns).alias("hash"))
    names = known.columns[:-2]
    n, low, high, mean, *filled = known.agg(
        F.count("*"), F.min("label"), F.max("label"), F.avg("label"), *[F.count(c) for c in names]).first()
    if not n:
        raise ValueError("no row has a label")
    # Features with one value everywhere cannot split rows.
    edges = {i: e for i, e in enumerate(bin_edges(known, names, params["maxBins"])) if e.size or 0 < filled[i] < n}
    if not edges:
        edges = {0: np.empty(0)}
    sizes = np.array([e.size + 2 for e in edges.values()])
    unit = (high - low or 1.0) / 2**24
    start = round(mean / unit) * unit

    def block(batches: Iterator[pa.RecordBatch]) -> Block:
        codes, residuals, hashes = [np.empty((len(edges), 0), np.uint8)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for batch in batches:
            values = [(batch.column(f"f{i}").to_numpy(zero_copy_only=False), e) for i, e in edges.items()]
            codes.append(np.stack([np.where(np.isnan(v), MISSING, np.searchsorted(e, v) + 1).astype(np.uint8) for v, e in values]))
            residuals.append(np.rint((batch.column("label").to_numpy() - start) / unit).astype(np.int32))
            hashes.append(batch.column("hash").to_numpy())
        return Block(np.concatenate(codes, 1), np.concatenate(residuals), np.concatenate(hashes).view(np.uint64))

    def trees(blocks: Block | SpreadBlocks | StoredBlocks) -> Iterator[dict]:
        index, bounds = np.array([*edges]), [np.array([-np.inf, *e, np.inf]) for e in edges.values()]
        for i, (feature, cut, gain, value) in enumerate(grow_trees(blocks, sizes, params)):
            # Bin b ends at edge b - 1; below the first are missing values alone, above the last edge nothing.
            ends = [float(bounds[f][min(c, bounds[f].size - 1)]) for f, c in zip(feature, cut)]
            yield {"tree": i, "feature": index[feature].tolist(), "threshold": ends, "gain": (gain * unit**2).tolist(),
                   "value": (value * unit + (start if i == 0 else 0.0)).tolist()}

    if n <= ROWS_PER_BLOCK:
        schema = pa.schema([("tree", pa.int32()), ("feature", pa.list_(pa.int32())),
                            *[(c, pa.list_(pa.float64())) for c in ("threshold", "gain", "value")]])
        grown = known.repartition(1).mapInArrow(
            lambda batches: [pa.RecordBatch.from_pylist([*trees(block(batches))], schema)], TREES).collect()
        return [row.asDict() for row in grown]

    # A job per level and tree: no more tasks than run at once, each with many blocks.
    spark = rows.sparkSession
    parts = spark.sparkContext.defaultParallelism
    if folder := shared_folder(spark):
        def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while some := [*islice(batches, BATCHES_PER_BLOCK)]:
                yield pa.RecordBatch.from_pydict({"name": [StoredBlocks.store(folder, block(some), sizes)]})

        files = known.coalesce(max(parts, n // ROWS_PER_FILE)).mapInArrow(stored, "name string").collect()
        spread = StoredBlocks(spark, folder, [row[0] for row in files])
    else:
        spread = spread_blocks(known.repartition(parts), block, len(edges))
    grown = [*trees(spread)]
    spread.release()
    return grown


def tree_values(trees: Sequence, columns: Sequence[Column]) -> Column:
    """The sum of all trees' values for the features in ``columns``; a missing value goes left."""
    feature, threshold, value = (np.array([t[c] for t in trees]) for c in ("feature", "threshold", "value"))

    @F.pandas_udf("double")
    def predict(*features: pd.Series) -> pd.Series:
        x = np.stack([f.to_numpy(float) for f in features])
        every, result = np.arange(x.shape[1]), np.zeros(x.shape[1])
        for f, t, v in zip(feature, threshold, value):
            node = np.zeros(x.shape[1], np.int64)
            while node.size and node[0] < f.size:
                node = 2 * node + 1 + (x[f[node], every] > t[node])
            result += v[node - f.size] if node.size else 0.0
        return pd.Series(result)

    return predict(*[c.cast("double") for c in columns])
