"""Importance resampling against a plain version with regular expressions and dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

from tripmetrics.llm import resampling as R

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def plain_resample(docs, target):
    def buckets(text):
        return [crc32(f.encode()) % 10_000 for f in plain_features(text)[1]]

    s = Counter(b for _, text in docs for b in buckets(text))
    t = Counter(b for text in target for b in buckets(text))
    s_all, t_all = sum(s.values()), sum(t.values())
    scored, long = {}, []
    for doc_id, text in docs:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored[doc_id] = [len(found), weight, score, None]
        if plain_features(text)[0] >= 20:
            long.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long)[:25 * len(long) // 100], 1):
        scored[doc_id][3] = rank
    return {(doc_id, *rest) for doc_id, rest in scored.items()}


def test_equals_the_plain_version(spark, make_docs):
    docs = [(i, " ".join(f"{'Ab' if j % 3 else 'zÉ'}{(i * j) % 23}-x_漢{j % 5}" for j in range(i % 60))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \n.;"), (1003, "one"), (1004, "w " * 50_000)]
    target = ["ab1 x ab2 x", None, "ab1-x and AB4!"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = {tuple(r) for r in R.resample(make_docs(docs), items).collect()}
    assert got == plain_resample(docs, target)


def test_draws_documents_like_the_target(spark, make_docs):
    docs = make_docs([(i, ("sun moon star " if i % 4 == 0 else "tax rent loan ") * 10) for i in range(2000)])
    target = spark.createDataFrame([("moon star sun " * 5000,)], "text string")
    drawn = [r["doc_id"] for r in R.resample(docs, target).collect() if r["rank"]]
    assert len(drawn) == 500 and sum(i % 4 == 0 for i in drawn) > 450


def test_odd_documents(spark, odd_docs):
    none = odd_docs.select("text").limit(0)
    got = R.resample(odd_docs, none).collect()
    assert len(got) == 9 and [r["doc_id"] for r in got if r["n_features"] > 20] == [4]
    assert [r["score"] for r in got if r["doc_id"] is None] == [None]
    assert R.resample(odd_docs.limit(0), none).collect() == []
