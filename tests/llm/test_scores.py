"""Quality, toxicity and language models on made-up documents with planted signals."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripmetrics.llm import language, quality, toxicity


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, make_docs):
    """Good and shouted texts; every fifth good text holds made-up abuse."""
    rng = random.Random(1)
    words = ["river", "stone", "market", "walk", "quiet", "garden", "window", "letter", "winter", "bread"]
    pairs, labels = [], []
    for i in range(400):
        text = prose(rng, words, 60)
        toxic = int(i % 5 == 0)
        if toxic:
            text += " " + prose(rng, ["grumblefool", "nastwit", "vilecrank"], 6)
        bad = int(i % 4 == 1)
        pairs.append((i, text.upper().replace(" ", "!! ") if bad else text))
        labels.append((i, 1 - bad, toxic))
    return make_docs(pairs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def check_held_out(corpus, module, label):
    docs, labels = corpus
    model = module.fit(docs, labels.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in module.score(docs, model).collect()}
    wanted = {r["doc_id"]: r[label] for r in labels.where("doc_id % 3 = 0").collect()}
    right = sum(found[i]["predicted"] == y for i, y in wanted.items())
    assert right >= 0.95 * len(wanted)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_quality_on_held_out_documents(corpus):
    check_held_out(corpus, quality, "quality")


def test_toxicity_on_held_out_documents(corpus):
    check_held_out(corpus, toxicity, "toxic")


def test_shared_backoff_counts_all_texts(make_docs):
    texts = ["Abab, cab!", "cab abba", None, "", "42", "abab"]
    grams = set()
    for word in {w for t in texts for w in re.findall("[a-z]+", (t or "").lower())}:
        grams |= {(i < toxicity.ORDER, word[max(0, i - toxicity.ORDER + 1):i + 1]) for i in range(len(word))}
        grams |= {(len(word) < toxicity.ORDER, word[max(0, len(word) - toxicity.ORDER + 1):] + " ")}
    pairs = Counter(gram[-2:] for _, gram in grams)
    before = Counter(gram[-2:-1] for _, gram in grams)
    wanted = sorted(n / before[pair[:-1]] for pair, n in pairs.items())
    found = sorted(r["share"] for r in toxicity.continuations(make_docs(list(enumerate(texts)))).collect())
    assert found == pytest.approx(wanted)


def test_language_on_held_out_documents(spark, make_docs):
    rng = random.Random(2)
    stems = {"en": ["the", "and", "house", "tree", "with"], "de": ["der", "und", "haus", "baum", "mit"]}
    rows = [(i, prose(rng, stems[lang], 12), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    probe = make_docs([(1, "the house with the tree"), (2, "der baum und das haus"), (3, "trees houses"), (4, "42 !!"),
                       (5, None)])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(probe, model).collect()}
    assert got == {1: "en", 2: "de", 3: "en", 4: "und", 5: "und"}


@pytest.mark.parametrize("module", [quality, toxicity])
def test_scores_of_odd_rows(module, corpus, odd_docs):
    model = module.fit(*corpus)
    rows = module.score(odd_docs, model, keep=odd_docs.columns).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert module.score(odd_docs.limit(0), model).count() == 0


def test_models_without_labels(corpus, odd_docs):
    docs, labels = corpus
    none = labels.limit(0)
    assert {r["score"] for r in quality.score(odd_docs, quality.fit(docs, none)).collect()} == {1.0}
    assert {r["predicted"] for r in toxicity.score(odd_docs, toxicity.fit(docs, none)).collect()} == {0}
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_accepting_documents_keeps_their_columns(corpus, odd_docs):
    kept = quality.accepted(odd_docs, quality.fit(*corpus))
    assert kept.schema == odd_docs.schema
