"""Mixes of sources: targets, thresholds and their documents."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripmetrics.llm import mixing as X


@pytest.fixture(scope="module")
def rows(spark):
    """One source holds most rows, one a single long document, one only empty ones, and one has no name."""
    source = (F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") == 0, "long").when(F.col("id") % 9 == 0, None)
              .when(F.col("id") % 5 == 0, "void").otherwise("cold"))
    size = F.when(source == "void", 0).when(source == "long", 5000).otherwise(F.col("id") % 40)
    return spark.range(6000).select(F.col("id").alias("doc_id"), source.alias("source"), size.cast("long").alias("size"),
                                    F.shiftrightunsigned(F.xxhash64("id"), 40).alias("at")).cache()


def shared_targets(sizes, weights, budget, repeats):
    """Hand out the budget by weight, and what is above a limit again, until nothing is left."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while budget > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        part, budget = {s: budget * weights[s] / total for s in open_}, 0.0
        for s, more in part.items():
            targets[s] += more
            if targets[s] >= repeats * sizes[s]:
                budget += targets[s] - repeats * sizes[s]
                targets[s] = repeats * sizes[s]
                open_.discard(s)
    return targets


@pytest.mark.parametrize("share", [0.1, 0.7, 1.5, 2.0])
def test_mix_meets_its_targets(rows, share):
    got = X.mix(rows, X.cycled_weights(rows.select("source").distinct()), share).collect()
    assert len(got) == 6000 and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    names = ["cold", "hot", "long", "void", None]
    wanted = shared_targets(sizes, dict(zip(names, [3, 1, 2, 3, 1])), share * sum(sizes.values()), 2)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(wanted[r["source"]])
    assert all(abs(taken[s] - wanted[s]) <= largest[s] for s in names)


def test_larger_budgets_only_add_documents(rows):
    weights = X.cycled_weights(rows.select("source").distinct())
    small, large = ({r["doc_id"]: r["taken"] for r in X.mix(rows, weights, s).collect()} for s in (0.4, 0.9))
    assert all(small[i] <= large[i] for i in small) and sum(small.values()) < sum(large.values())


def test_salted_join_changes_nothing(rows, monkeypatch):
    weights = X.cycled_weights(rows.select("source").distinct())
    plain = {tuple(r) for r in X.mix(rows, weights).collect()}
    monkeypatch.setattr(X, "small_enough", lambda df: (df, False))
    assert {tuple(r) for r in X.mix(rows, weights).collect()} == plain


def test_odd_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = X.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 0, 1, 1, 1, 3, 4, 30_000]
    odd_docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert X.mixed_documents(spark, f"{tmp_path}/none").collect() == []
