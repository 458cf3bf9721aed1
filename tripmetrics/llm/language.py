"""Language identification: known words first, then ever shorter character n-grams.

For every language the model holds log frequencies of words and of character
n-grams. A word that the model knows is judged by its own frequencies. An unseen
word falls back to its longest n-grams of which at least one is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import Codes, lookup, slices
from tripmetrics.llm.tables import fold_of, labelled_sample, map_texts, read

LONGEST = 4
SAMPLE_PER_LANGUAGE = 2000
LEAST_COUNT = 2
WORD = 0
UNDETERMINED = "und"


class Words:
    """The distinct words of several texts, and each occurrence's word and text."""

    def __init__(self, texts: list[str | None]):
        self.runs = Codes(texts).fold()
        starts, ends, self.text = self.runs.runs(self.runs.codes != 0x20)
        self.hash, first, self.word = np.unique(self.runs.hash_runs(starts, ends), return_index=True,
                                                return_inverse=True)
        self.starts, self.ends = starts[first], ends[first]

    def grams(self, n: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``n``-grams of the given distinct words, and the word of each."""
        count = np.maximum(self.ends[words] - self.starts[words] - n + 1, 0)
        owner = np.repeat(words, count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + self.starts[owner]
        return self.runs.hash_runs(at, at + n), owner


@dataclass
class LanguageModel:
    """``tables[n]``: sorted hashes of n-grams (0: words) and each one's log share of every language's total."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def word_shares(self, words: Words) -> np.ndarray:
        """For each distinct word, how much it speaks for each language (rows sum to 1, or are 0)."""
        logs = np.zeros((len(words.hash), len(self.languages)), np.float32)
        keys, values = self.tables[WORD]
        at = lookup(keys, words.hash)
        logs[at >= 0] = values[at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        for n in range(LONGEST, 0, -1):
            gram, owner = words.grams(n, unseen)
            keys, values = self.tables[n]
            at = lookup(keys, gram)
            known, owner = at[at >= 0], owner[at >= 0]
            times = np.bincount(owner, minlength=len(logs))
            for i in range(len(self.languages)):
                logs[:, i] += np.bincount(owner, values[known, i], minlength=len(logs)) / np.maximum(times, 1)
            unseen = unseen[times[unseen] == 0]
        shares = np.exp(logs - logs.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        shares[unseen] = 0
        return shares

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language whose words' log shares add up highest, and its mean share over the words."""
        words = Words(texts)
        n = len(texts)
        if not self.languages or not len(words.text):
            return [UNDETERMINED] * n, np.zeros(n)
        shares = self.word_shares(words)
        evidence = np.log(np.maximum(shares, 1e-4))
        total = np.stack([np.bincount(words.text, evidence[words.word, i], minlength=n)
                          for i in range(len(self.languages))], 1)
        best = total.argmax(1)
        count = np.bincount(words.text, minlength=n)
        score = np.bincount(words.text, shares[words.word, best[words.text]], minlength=n) / np.maximum(count, 1)
        names = [self.languages[b] if c else UNDETERMINED for b, c in zip(best, count)]
        return names, np.clip(score, 0, 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            names = part.column("label").to_pylist()
            texts = part.column("text").to_pylist()
            for name in dict.fromkeys(names):
                words = Words([t for t, own in zip(texts, names) if own == name])
                times = np.bincount(words.word, minlength=len(words.hash))
                for n in range(LONGEST + 1):
                    if n == WORD:
                        keys, count = words.hash, times
                    else:
                        gram, owner = words.grams(n, np.arange(len(words.hash)))
                        keys, of = np.unique(gram, return_inverse=True)
                        count = np.bincount(of, times[owner], minlength=len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "label": [name] * len(keys), "n": np.full(len(keys), n, np.int32),
                        "gram": keys.view(np.int64), "count": count.astype(np.int64)})


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, lang: str = "lang") -> LanguageModel:
    """Word and n-gram frequencies from about ``per_language`` documents of each language in ``lang``."""
    sample = labelled_sample(docs, docs.select("doc_id", lang), lang, per_language)
    rows = (sample.mapInArrow(_count, "label string, n int, gram long, count long")
            .groupBy("label", "n", "gram").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= LEAST_COUNT).toArrow())
    names = np.array(rows["label"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    own = np.searchsorted(np.array(languages, dtype=object), names) if languages else np.zeros(0, int)
    size, gram, count = (rows[k].to_numpy() for k in ("n", "gram", "count"))
    tables = {}
    for n in range(LONGEST + 1):
        at = size == n
        keys, of = np.unique(gram[at].view(np.uint64), return_inverse=True)
        counts = np.full((len(keys), len(languages)), 0.5)
        np.add.at(counts, (of, own[at]), count[at])
        tables[n] = (keys, np.log(counts / np.maximum(counts.sum(0), 1)).astype(np.float32))
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel, keep=("doc_id",)) -> DataFrame:
    """The kept columns with ``lang_pred`` and ``score`` (0 to 1).

    Null texts, texts without letters and every text under a model without
    languages are ``und`` with score 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts):
        names, score = shared.value.identify(texts)
        return {"lang_pred": names, "score": score}

    return map_texts(docs, {"lang_pred": "string", "score": "double"}, judge, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two of three folds of ids."""
    docs = read(spark, data_dir, "documents")
    held = fold_of(F.col("doc_id"), 3) == 1
    return identify(docs, fit(docs.where(~held))).select("doc_id", held.alias("held_out"), "lang_pred", "score")
