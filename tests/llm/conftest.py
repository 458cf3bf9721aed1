"""Small made-up documents for the corpus operators, odd rows among them."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a further column named like one that operators add."""

    def make(pairs):
        rows = [(i, t, "en", "s", None if t is None else len(t), "own") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, very long, repeated and word-poor texts, and a null id."""
    long = " ".join(f"w{i % 7919}x{i}" for i in range(30_000))
    return make_docs([(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "one"), (5, "one"), (None, "no id here"),
                      (6, "x" * 5000), (7, "naïve 漢字 🎉 ok")])
