"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tripmetrics.llm.minhash import superminhash
from tripmetrics.llm.near_duplicates import components, near_duplicates, without_near_duplicates


def brute_force(pairs, words, percent):
    """Component ids from comparing every two documents' shingle sets."""
    sets = []
    for _, text in pairs:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(pairs)))
    for a in range(len(pairs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return {(i, len(s), min(pairs[k][0] for k, h in enumerate(group) if h == g))
            for (i, _), s, g in zip(pairs, sets, group)}


def test_groups_equal_brute_force(make_docs):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    pairs = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 40, 120]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 8)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            pairs.append((len(pairs), " ".join(copy)))
    pairs += [(900, None), (901, ""), (902, " \t"), (903, "Lone"), (904, "lone"), (905, "two  WORDS"), (906, "two words")]
    for words_per_shingle in (2, 5):
        rows = near_duplicates(make_docs(pairs), words=words_per_shingle).collect()
        got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows}
        assert got == brute_force(pairs, words_per_shingle, 80)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_odd_rows_and_empty_tables(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = without_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_signature_agreement_estimates_likeness():
    rng = np.random.default_rng(5)
    shares = []
    for _ in range(200):
        values = rng.integers(0, 2**63, 90).astype(np.uint64)
        shares.append(np.mean(superminhash(values[:80], 120) == superminhash(values[10:], 120)))
    assert abs(np.mean(shares) - 70 / 90) < 0.01
    independent = np.sqrt(7 / 9 * 2 / 9 / 120)
    assert np.std(shares) < 0.9 * independent


def test_components_of_chains(spark):
    links = [(bytes([i]), bytes([i + 1])) for i in range(1, 40) if i % 10]
    rows = components(spark.createDataFrame(links, "a binary, b binary")).collect()
    assert {(r["node"][0], r["component"][0]) for r in rows} == {(i, (i - 1) // 10 * 10 + 1) for i in range(1, 41)}
