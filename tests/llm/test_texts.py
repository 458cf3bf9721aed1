"""Shards, fingerprints, benchmark items, secrets, HTML and pieces on made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
from importlib import util

import numpy as np
import pytest

from pyspark.sql import functions as F
from tripmetrics.llm import arrays, decontamination, fingerprints, html_text, pieces, secrets, sharding

ITEM = ("The farmer sold 12 baskets of apples on Monday and gave Anna 5 kg of pears for the long winter, "
        "so how many baskets did Anna carry home in 3 hours?")
CHANGED = ITEM.replace("12", "40").replace("Anna", "Boris").replace("5 kg", "9 pounds").replace("3 hours", "7 days")


def test_shards_are_contiguous_and_even(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"))
    found = sorted(sharding.shard_by_bytes(rows, "size", ["doc_id"], 7).collect())
    totals = [sum(r["size"] for r in found if r["shard"] == k) for k in range(7)]
    assert max(totals) - min(totals) <= 2 * 97
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    for k in range(7):
        assert [r["slot"] for r in found if r["shard"] == k] == list(range(sum(r["shard"] == k for r in found)))
    assert sharding.shard_by_bytes(rows.limit(0), "size", ["doc_id"]).count() == 0


def test_equal_runs_have_equal_hashes_wherever_they_stand():
    run, before = "wörd 😀 \U0010ffff", ["", "x" * 4095, "é" * 9000, "😀" * 4097]
    codes = arrays.Codes([b + run for b in before] + [run[::-1]])
    hashes = codes.hash_runs(codes.ends - len(run), codes.ends)
    assert len(set(hashes[:-1].tolist())) == 1 and hashes[-1] != hashes[0]


def test_hashing_leaves_no_large_tables_in_a_worker():
    spec = util.find_spec("tripmetrics.llm.arrays")
    fresh = util.module_from_spec(spec)  # as in a new worker
    spec.loader.exec_module(fresh)
    tracemalloc.start()
    try:
        fresh.Codes(["a few words"]).hash_runs(np.array([0]), np.array([5]))
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()


def test_sketches_estimate_likeness_and_merge(spark):
    words = [f"w{i}" for i in range(4000)]
    row = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words[1000:]))], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"),
        fingerprints.sketch(F.concat_ws(" ", "a", "b")).alias("both"))
    got = row.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("like"),
                     fingerprints.containment(F.col("a"), F.col("b")).alias("part"),
                     F.size(F.array_except(fingerprints.merged(F.col("a"), F.col("b")), F.col("both"))).alias("lost")).first()
    assert abs(got["like"] - 0.5) < 0.1 and abs(got["part"] - 2 / 3) < 0.1 and got["lost"] == 0


def test_sketches_of_odd_rows(odd_docs):
    rows = odd_docs.select("doc_id", fingerprints.sketch(F.col("text")).alias("s")).collect()
    assert {r["doc_id"] for r in rows if not r["s"]} == {1, 2, 3}


def test_next_row_across_ranges(spark):
    rows = spark.range(0, 500, 5).select(F.col("id").alias("k"), F.col("id").cast("string").alias("v"))
    got = {r["k"]: r["next_v"] for r in fingerprints.with_next(rows, "k", ["v"], rows_per_range=7).collect()}
    assert got == {k: str((k + 5) % 500) for k in range(0, 500, 5)}


def test_next_row_of_ids_too_large_for_a_double(spark):
    ids = [None, 3, *(2**60 + i for i in range(0, 3000, 7))]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "k long, v string")
    got = {r["k"]: r["next_v"] for r in fingerprints.with_next(rows, "k", ["v"], rows_per_range=50).collect()}
    assert got == {k: str(following) for k, following in zip(ids, [*ids[1:], ids[0]])}


def test_changed_items_are_found(spark, make_docs, odd_docs):
    bench = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    filler = "Some ordinary words stand here before anything else happens at all. "
    mixed = CHANGED.replace("many baskets did Boris", "many baskets did Carla")
    docs = make_docs([(1, filler + ITEM), (2, filler + CHANGED + " " + filler), (3, filler * 5), (4, filler + mixed)])
    found = {r["doc_id"]: r for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {1, 2}
    assert found[1]["changed_slots"] == 0 and found[2]["changed_slots"] >= 4
    assert {r["doc_id"] for r in decontamination.without_contaminated(docs, bench).collect()} == {3, 4}
    assert decontamination.contaminated(odd_docs, bench).count() == 0
    assert decontamination.without_contaminated(odd_docs, bench).count() == odd_docs.count()


def test_texts_that_repeat_an_item_are_searched_stretch_by_stretch(spark, make_docs):
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    docs = make_docs([(1, f"{CHANGED} " * 3000), (2, "so it goes. " * 50_000 + CHANGED)])
    found = {r["doc_id"]: r for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {1, 2}
    assert found[1]["coverage"] == found[2]["coverage"] == 1.0 and found[2]["position"] == 150_000


def test_items_with_words_put_in_are_found(spark, make_docs):
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    words = ITEM.split(" ")
    longer = ITEM.replace("Anna", "Mary Ann")
    one, two = (" ".join([*words[:11], "really", *words[11:22], *extra, *words[22:]]) for extra in ([], ["quickly"]))
    backwards = " ".join(" ".join(words[i:i + 6]) for i in range(24, -1, -6))
    docs = make_docs([(1, longer), (2, one), (3, two), (4, "so it goes " * 9 + two), (5, backwards)])
    found = {r["doc_id"]: r for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1]["coverage"] == 1.0 and found[3]["position"] == 0 and found[4]["position"] == 27


def test_equal_numbers_of_an_item_may_change_apart(spark, make_docs):
    item = "Tom buys 5 red apples and then 5 green pears at the market before he goes home"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = make_docs([(1, item.replace("5 red", "7 red").replace("5 green", "3 green"))])
    found = decontamination.contaminated(docs, bench).first()
    assert found["coverage"] == 1.0 and found["changed_slots"] == 2


def test_items_without_a_template_are_found(spark, make_docs):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "The Old Man And The Sea By The Shore"), (3, "Hamlet"),
                                   (4, "小明有5个苹果，他又买了3个梨，现在一共有几个水果？"), (5, "谁写了？")],
                                  "item_id long, text string")
    docs = make_docs([(1, "Now tell me: who wrote Hamlet? Nobody knows."), (2, "Read The Old Man And The Sea By The Shore."),
                      (3, "hamlet"), (4, "问题：小明有8个苹果，他又买了6个梨，现在一共有几个水果？"), (5, "他问谁写了这本书"),
                      (6, "Who wrote it, and who is Hamlet? The Old Man And The Sea By A Lake")])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)}


def test_base_findings():
    # Made-up credentials.
    text = "é Password: 'abcdefgh1' AKIAABCDEFGHIJKL token=short " + "0f" * 16
    assert secrets.base_findings(text) == [(2, 22, "assign"), (24, 40, "access"), (53, 85, "hex")]
    assert secrets.base_findings("secret: token: abcdefghij") == []


def test_secrets_are_scanned_and_redacted(spark, make_docs, odd_docs):
    # Made-up credentials among ordinary long tokens with digits.
    pairs = [(i, f"note {i} password={i:04d}abcdef{i * 7919 % 10**10:010x} then call room-number-{i:04d}-north-wing now")
             for i in range(300)]
    docs = make_docs(pairs)
    network = secrets.fit(secrets.labelled_findings(docs))
    assert network is not None
    rows = secrets.scan(docs, network).collect()
    assert all(r["findings"][0]["kind"] == "assign" for r in rows)
    assert sum(len(r["findings"]) == 1 for r in rows) >= 290
    clean = secrets.without_secrets(docs, network)
    assert clean.schema == docs.schema
    texts = [r["text"] for r in clean.collect()]
    assert not any("password=" in t for t in texts) and all(t.startswith("note ") and t.endswith(" now") for t in texts)
    assert secrets.without_secrets(odd_docs, None).count() == odd_docs.count()


@pytest.mark.parametrize("html, text", [
    (None, None),
    ("", ""),
    ("<title>no</title><p>One<p>Two <b>bold</b>  word<br>next", "One\n\nTwo bold word\nnext"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>after", "- a\n- b\n  1. c\n  2. d\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>Roberta<td>14</table>", "Name     N\nRoberta  14"),
    ("<div>a</div><div hidden>b</div><p style='display: none'>c</p><script>d('</p>')</script>e", "a\ne"),
    ("<pre>x\n  y</pre>", "x\n  y"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<html><head><title>no</title><p>Hello", "Hello"),
    ("<head><meta charset=utf-8> Hello", "Hello"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> <span aria-hidden=true>holds</span>", "so x=2 holds"),
    ("Size <select><option>S<option selected>M<option>L</select>now", "Size M now"),
    ("<select><option>S<option>M</select>", "S"),
    ("<select multiple><option>S<option>M</select>", "S, M"),
    ("<pre>" + "<b>" * 20 + "x\n  y</pre>", "x\n  y"),
    (f"<table><tr><td>{'long ' * 20}<td>b<tr><td>a<td>c</table>", f"{' '.join(['long'] * 20)}\n   b\na  c"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_unclosed_tags_take_linear_time_and_lose_no_text():
    began = time.process_time()
    for tags in ("<b>", "<p><button>", "<table><tr><td>", "<select><option>", "<ul><li>"):
        html = tags * 20_000 + "".join(f"<div>{i}" for i in range(20_000)) + "</i>" * 20_000
        found = html_text.visible_text(html)
        assert [w for w in found.split() if w.isdigit()] == [str(i) for i in range(20_000)]
    assert time.process_time() - began < 30


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of piece models")
def test_pieces_equal_the_library_and_read_back(make_docs, odd_docs):
    from sentencepiece import SentencePieceProcessor

    vocabulary = pieces.Vocabulary.load()
    texts = ["Hello, world!  Two   spaces.", "naïve 漢字 🎉 3.14%\n\ttabs", " lead and trail ", "http://a.example/b?c=d_e-f" * 5]
    docs = make_docs(list(enumerate(texts))).union(odd_docs)
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for held in (10, 10**6):
        encoded = pieces.encode(docs, vocabulary, broadcast_words=held, check=True)
        assert all(r["restored"] for r in encoded.collect())
        rows = pieces.decode(encoded, vocabulary, keep=["text", "ids"]).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r["decoded"] == r["text"]
            if r["text"] and not re.fullmatch("x+", r["text"]):
                assert r["ids"] == model.encode(r["text"])


def test_the_network_adds_secrets_that_no_pattern_knows(spark, make_docs):
    # Made-up credentials: a third follow the patterns, the last ones do not.
    def made(i, n):
        return hashlib.sha256(f"made up {i}".encode()).hexdigest()[:n].replace("a", "Q").replace("b", "Zk").replace("1", "w")

    words = ["paid", "ring", "to", "all", "see", "we", "order", "shop", "and", "then", "at", "noon"]

    def note(i):
        near = [words[i * k % 12] for k in (1, 5, 7, 11)]
        token = f"token: {made(i, 30)}" if i % 3 == 0 else f"{i * 7919**4 % 10**16:016d}" if i % 3 == 1 else f"shop-number-{i:04d}-north"
        return " ".join([*near[:2], token, *near[2:]])

    docs = make_docs([(i, note(i)) for i in range(1500)])
    network = secrets.fit(secrets.labelled_findings(docs))
    unknown = [f"ghp_{made(1, 36)}", f"sk_live_{made(2, 24)}", f"Authorization: Bearer {made(3, 40)}", f"pwd={made(4, 20)}"]
    plain = ["call 4929000011112222 today", "see room-number-0012-north-wing", "ordered 2024010112304500 in all"]
    for text in unknown:
        assert [kind for _, _, kind in secrets.findings(f"use {text} here", network)] == ["network"], text
    for text in plain:
        assert secrets.findings(text, network) == [], text


def test_no_candidates_and_many_findings(spark, make_docs):
    assert secrets.fit(secrets.labelled_findings(make_docs([(1, "two"), (2, "short texts")]))) is None
    assert secrets.fit(secrets.labelled_findings(make_docs([(1, "x")]).limit(0))) is None
    many = "token=abcdefgh12345678 number-1234567890123456 " * 20_000  # made up
    assert len(secrets.findings(many, None)) == 20_000


def test_the_network_learns_from_every_text(spark, make_docs, monkeypatch):
    """Each of many texts gives its finding, and findings dealt to several parts train one network."""
    # Made-up credentials and plain numbers.
    docs = make_docs([(1, None)]).union(spark.range(24_000).selectExpr(
        "id", "if(id % 2 = 0, concat('token: ', substr(sha2(string(id), 256), 1, 30)), concat('call ', repeat(id % 10, 16 + id div 1500)))",
        "'en'", "'s'", "0L", "'own'"))
    found = secrets.labelled_findings(docs).persist()
    every = {secrets.windows(t, secrets.candidates(t)).tobytes() for (t,) in docs.where("text is not null").select("text").collect()}
    assert found.count() == len(every)
    monkeypatch.setattr(secrets, "FINDINGS_PER_PART", 3000)
    network = secrets.fit(found)
    found.unpersist()
    assert [k for _, _, k in secrets.findings("use 4be1c07d92fa63e8b5d10c7a9f2e36 now", network)] == ["network"]
    assert secrets.findings("call 4444444444444444 now", network) == []
