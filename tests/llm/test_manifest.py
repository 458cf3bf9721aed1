"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripmetrics.llm import manifest as M


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of the nodes and, for each, the siblings on its way there."""
    siblings: list[list[str]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 11, 64, 100])
def test_appending_gives_the_tree_built_level_by_level(n):
    leaves = [digest(str(i)) for i in range(n)]
    root, witnesses = M.append_leaves(leaves)
    wanted, siblings = plain_tree(leaves)
    assert root == wanted
    assert [["".join(step) for step in w if any(step)] for w in witnesses] == siblings


def test_rows_of_many_blocks_and_parts(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_HEIGHT", 2)
    monkeypatch.setattr(M, "BLOCK", 4)
    sizes = {None: 1, "": 7, "de": 70, "en": 4, "ü": 17}
    rows = [(part, i // 2, f"{part}{i // 2}", "own") for part, n in sizes.items() for i in range(n)]  # rows come twice
    table = spark.createDataFrame(rows, "part string, id long, text string, root string")
    table = table.withColumn("leaf", F.sha2("text", 256))
    got = M.manifest(table, "part", ["id"], "leaf").withColumns(
        {"proof": M.witness_digest(), "back": M.folded("leaf"), "other": M.folded(F.sha2(F.lit("altered"), 256))}).collect()

    trees = {p: plain_tree([digest(t) for q, _, t, _ in rows if q == p]) for p in sizes}
    root, above = plain_tree([trees[p][0] for p in sizes])
    wanted = sorted(digest("".join(own + top)) for p, top in zip(sizes, above) for own in trees[p][1])
    assert sorted(r["proof"] for r in got) == wanted
    assert {r["root"] for r in got} == {root} == {r["back"] for r in got}
    assert all(r["subroot"] == trees[r["part"]][0] and r["other"] != root for r in got)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "part string, id long, leaf string")
    assert M.manifest(empty, "part", ["id"], "leaf").collect() == []


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", ""), (None, None)],
                                 "a string, b string")
    got = [r[0] for r in rows.select(M.row_digest(["a", "b"])).collect()]
    assert got == [digest(s) for s in ["2:ab1:c", "1:a2:bc", "-1:-", "1:--", "2:é0:", "--"]]
