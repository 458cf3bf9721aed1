"""Toxicity by class-conditional Kneser-Ney models over the characters of words.

Two models, one of toxic and one of ordinary documents, predict each character of
a word from the up to four before it. Where a class has not seen a continuation it
backs off, with Kneser-Ney's absolute discount, to continuation counts that both
classes share, so a rare expression does not count against either class merely
for being rare. A document's score compares its length-normalised log-likelihoods.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import Codes, lookup, slices
from tripmetrics.llm.tables import bound_batches, fold_of, labelled_sample, map_texts, read
from tripmetrics.session import stored_once

ORDER = 5
DISCOUNT = 0.75
SAMPLE_PER_LABEL = 4000
ACCEPT = 0.3


class WordGrams:
    """The distinct words of several texts and their character n-grams.

    ``word`` and ``text`` list each occurrence of a word. For each n-gram of each
    distinct word: ``owner`` (the word), ``gram``, ``context`` (the gram without
    its last character) and ``ending`` (its last two characters), as hashes.
    """

    def __init__(self, texts: list[str | None]):
        runs = Codes(texts).fold()
        starts, ends, self.text = runs.runs(runs.codes != 0x20)
        _, first, self.word = np.unique(runs.hash_runs(starts, ends), return_index=True, return_inverse=True)
        starts = starts[first]
        self.length = ends[first] - starts + 1  # the end of the word is predicted, too
        self.owner = np.repeat(np.arange(len(starts)), self.length)
        at = np.arange(len(self.owner)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        begin = starts[self.owner]
        at = at + begin
        left = np.maximum(at - ORDER + 1, begin)
        initial = (left == begin).astype(np.uint64)  # a word's start is part of the context
        self.gram = runs.hash_runs(left, at + 1) ^ initial
        self.context = runs.hash_runs(left, at) ^ initial
        self.ending = runs.hash_runs(np.maximum(at - 1, begin), at + 1)
        self.tail = runs.hash_runs(np.maximum(at - 1, begin), at)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of grams and, for unseen grams, of contexts; then a calibrated slope and offset."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratio(self, texts: list[str | None]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per character; 0 for texts without letters."""
        w = WordGrams(texts)
        gram, context = lookup(self.grams, w.gram), lookup(self.contexts, w.context)
        value = np.zeros(len(w.owner))
        value[context >= 0] = self.context_ratio[context[context >= 0]]
        value[gram >= 0] = self.gram_ratio[gram[gram >= 0]]
        by_word = np.bincount(w.owner, value, minlength=len(w.length))
        total = np.bincount(w.text, by_word[w.word], minlength=len(texts))
        return total / np.maximum(np.bincount(w.text, w.length[w.word], minlength=len(texts)), 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratio(texts) + self.offset, -50, 50)))


def _counted(texts: list[str | None], labels: list[int]) -> dict:
    found = {k: [] for k in ("toxic", "gram", "context", "ending", "tail", "n")}
    for toxic in (0, 1):
        w = WordGrams([t for t, y in zip(texts, labels) if (y == 1) == toxic])
        grams, first, of = np.unique(w.gram, return_index=True, return_inverse=True)
        times = np.bincount(w.word, minlength=len(w.length))[w.owner]
        found["toxic"].append(np.full(len(grams), toxic))
        found["n"].append(np.bincount(of, times, minlength=len(grams)))
        found["gram"].append(grams)
        for k in ("context", "ending", "tail"):
            found[k].append(getattr(w, k)[first])
    return {k: np.concatenate(v).astype(np.int64 if k in ("toxic", "n") else np.uint64).view(np.int64)
            for k, v in found.items()}


def continuations(docs: DataFrame, text: str = "text") -> DataFrame:
    """The shared backoff: how likely a character follows the one before it (``ending``, ``share``).

    Kneser-Ney counts the distinct n-grams that end in the two characters, not their
    occurrences. They come from the distinct words of all texts, labelled or not.
    """

    def words(batches):
        for batch in batches:
            for part in slices(batch):
                runs = Codes(part.column("text").to_pylist()).fold()
                starts, ends, _ = runs.runs(runs.codes != 0x20)
                _, first = np.unique(runs.hash_runs(starts, ends), return_index=True)
                joined = runs.codes.tobytes().decode("utf-32-le")
                found = [joined[a:b] for a, b in zip(starts[first], ends[first])]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    def grams(batches):
        for batch in batches:
            for part in slices(batch):
                w = WordGrams(part.column("text").to_pylist())
                _, first = np.unique(w.gram, return_index=True)
                yield pa.RecordBatch.from_pydict({k: getattr(w, k)[first].view(np.int64) for k in ("gram", "tail", "ending")})

    bound_batches(docs.sparkSession)
    distinct = (docs.select(F.col(text).alias("text")).mapInArrow(words, "text string").distinct()
                .mapInArrow(grams, "gram long, tail long, ending long").distinct())
    # A character has no more successors than there are characters, so a window by it stays small.
    return (distinct.groupBy("tail", "ending").agg(F.count("*").alias("n"))
            .select("ending", (F.col("n") / F.sum("n").over(Window.partitionBy("tail"))).alias("share")))


def ratios(table: dict[str, np.ndarray]) -> ToxicityModel:
    """The two Kneser-Ney models from counts per class and gram, as ratios of their probabilities.

    ``share`` is the shared backoff probability of each gram's last character.
    """
    grams, first, gram = np.unique(table["gram"], return_index=True, return_inverse=True)
    contexts, context = np.unique(table["context"][first], return_inverse=True)
    shared = table["share"][first]
    log_gram, log_context = [], []
    for toxic in (1, 0):
        own = table["toxic"] == toxic
        count = np.bincount(gram[own], table["n"][own], minlength=len(grams))
        total = np.bincount(context, count, minlength=len(contexts))
        kinds = np.bincount(context, count > 0, minlength=len(contexts))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
        log_gram.append(np.log(seen + backoff[context] * shared))
        log_context.append(np.log(backoff))
    return ToxicityModel(grams, log_gram[0] - log_gram[1], contexts, log_context[0] - log_context[1])


def calibrated(ratio: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best (Newton's method, lightly penalised)."""
    scale = max(float(np.std(ratio)), 1e-9)
    x = np.stack([ratio / scale, np.ones(len(ratio))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit both models on about ``per_label`` documents of each label.

    The curve from ratios to scores is fitted on documents that the counts left
    out: each half of the sample is scored by the models of the other half.
    """
    sample = stored_once(labelled_sample(docs, labels, label, per_label)
                         .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")))
    share = {r["label"]: r["count"] for r in labels.where(F.col(label).isNotNull())
             .groupBy(F.col(label).alias("label")).count().collect()}

    def counts(batches):
        for batch in batches:
            for part in slices(batch):
                for half in (0, 1):
                    rows = [r for r in part.to_pylist() if r["half"] == half]
                    if rows:
                        found = _counted([r["text"] for r in rows], [r["label"] for r in rows])
                        yield pa.RecordBatch.from_pydict({"half": np.full(len(found["n"]), half), **found})

    keys = ["half", "toxic", "gram", "context", "ending", "tail"]
    schema = ", ".join(f"{k} long" for k in [*keys, "n"])
    rows = sample.mapInArrow(counts, schema).groupBy(*keys).agg(F.sum("n").alias("n")).toArrow()
    table = {k: rows[k].to_numpy().view(np.uint64 if k in keys[2:] else np.int64) for k in rows.column_names}
    # The sample's own endings are few enough to broadcast.
    own = sample.sparkSession.createDataFrame(pa.table({"ending": np.unique(rows["ending"].to_numpy())}))
    backoff = continuations(docs).join(F.broadcast(own), "ending").orderBy("ending").toArrow()
    endings = backoff["ending"].to_numpy()
    table["share"] = backoff["share"].to_numpy()[lookup(endings, rows["ending"].to_numpy())]
    model = ratios(table)
    halves = [ratios({k: v[table["half"] != half] for k, v in table.items()}) for half in (0, 1)]
    others = sample.sparkSession.sparkContext.broadcast(halves)
    scored = map_texts(sample, {"r0": "double", "r1": "double"}, lambda texts: {
        f"r{i}": others.value[i].ratio(texts) for i in (0, 1)}, keep=["label", "half"]).toArrow().to_pydict()
    ratio = np.array([r1 if half else r0 for r0, r1, half in zip(scored["r0"], scored["r1"], scored["half"])])
    toxic = np.array([float(y == 1) for y in scored["label"]])
    if 0 < toxic.sum() < len(toxic):
        order = np.lexsort((toxic, ratio))
        model.slope, model.offset = calibrated(ratio[order], toxic[order])
        # The sample holds more toxic documents than the labels do; move the odds back.
        positive = share.get(1, 0)
        rest = sum(share.values()) - positive
        model.offset += float(np.log(positive / rest) - np.log(toxic.sum() / (len(toxic) - toxic.sum())))
    else:
        model.slope, model.offset = 0.0, 30.0 if len(toxic) and toxic.all() else -30.0
    return model


def score(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), accept: float = ACCEPT) -> DataFrame:
    """The kept columns with ``score`` (0 to 1) and ``predicted`` (1 where the score reaches ``accept``).

    Null texts and texts without letters get the score of a ratio of 0. Without
    labelled documents of both classes the score is 0 (or 1, if all are toxic).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts):
        p = shared.value.score(texts)
        return {"score": p, "predicted": (p >= accept).astype(np.int32)}

    return map_texts(docs, {"score": "double", "predicted": "int"}, judge, keep)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three of four folds of labelled ids."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold_of(F.col("doc_id"), 4) != 2)
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")
