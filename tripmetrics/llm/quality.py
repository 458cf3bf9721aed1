"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document becomes a vector of hashed character trigrams and of how often a word
repeats the one before it. A truncated SVD of a labelled sample gives a
low-dimensional space in which every document is compared with every labelled
one: exact cosine products, one block of documents at a time. The nearest
labelled documents vote, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import Codes, mix, not_space
from tripmetrics.llm.tables import fold_of, labelled_sample, map_texts, read

TERMS = 2048
DIMENSIONS = 32
NEIGHBOURS = 7
SHARPNESS = 8
SAMPLE_PER_LABEL = 1500
ACCEPT = 0.7


def term_vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text: square-rooted trigram frequencies, length 1, and the share of repeated words."""
    runs = Codes(texts)
    n = len(texts)
    codes = runs.codes.astype(np.uint64)
    owner = np.repeat(np.arange(n), runs.ends - runs.starts + 1)
    trigram = mix((codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:])
    inside = owner[:-2] == owner[2:]
    term = (trigram % np.uint64(TERMS - 1)).astype(np.int64)
    found = np.bincount((owner[:-2] * TERMS + term)[inside], minlength=n * TERMS).reshape(n, TERMS)
    vectors = np.sqrt(found, dtype=np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    starts, ends, text = runs.runs(not_space(runs.codes))
    word = runs.hash_runs(starts, ends)
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    words = np.maximum(np.bincount(text, minlength=n), 1)
    vectors[:, -1] = 2 * np.sqrt(np.bincount(text[1:][again], minlength=n) / words)
    return vectors


@dataclass
class NeighbourModel:
    """Labelled vectors in the latent space, and how to get there. ``basis`` is None without labelled documents."""

    basis: np.ndarray | None
    centre: np.ndarray | None
    vectors: np.ndarray | None
    labels: np.ndarray | None

    def place(self, terms: np.ndarray) -> np.ndarray:
        spots = terms @ self.basis - self.centre
        return spots / np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted share of neighbours labelled 1; 1 where nothing was learned."""
        if self.basis is None:
            return np.ones(len(texts))
        cosine = self.place(term_vectors(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 1e-3).astype(np.float64) ** SHARPNESS
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        per_label: int = SAMPLE_PER_LABEL) -> NeighbourModel:
    """Fit the space and the voters on about ``per_label`` documents of each label (0 and 1)."""
    sample = labelled_sample(docs, labels, label, per_label)
    rows = map_texts(sample, {"terms": "binary"}, lambda texts: {
        "terms": [row.astype(np.float16).tobytes() for row in term_vectors(texts)]}, keep=["label"]).toArrow()
    if not rows.num_rows:
        return NeighbourModel(None, None, None, None)
    # Sorted, so that the fit does not depend on the order in which tasks end.
    pairs = sorted(zip(rows["terms"].to_pylist(), rows["label"].to_pylist()))
    terms = np.stack([np.frombuffer(t, np.float16) for t, _ in pairs]).astype(np.float32)
    _, directions = np.linalg.eigh(terms.T @ terms)
    basis = np.ascontiguousarray(directions[:, -DIMENSIONS:])
    spots = terms @ basis
    model = NeighbourModel(basis, spots.mean(0), None, np.array([float(y) for _, y in pairs]))
    model.vectors = model.place(terms)
    return model


def score(docs: DataFrame, model: NeighbourModel, keep=("doc_id",), accept: float = ACCEPT) -> DataFrame:
    """The kept columns with ``score`` (0 to 1) and ``predicted`` (1 where the score reaches ``accept``).

    Null and empty texts get the vote of the labelled documents nearest to an
    empty one; repeated rows get equal scores; an empty table gives an empty result.
    """
    voters = docs.sparkSession.sparkContext.broadcast(model)

    def vote(texts):
        share = voters.value.score(texts)
        return {"score": share, "predicted": (share >= accept).astype(np.int32)}

    return map_texts(docs, {"score": "double", "predicted": "int"}, vote, keep)


def accepted(docs: DataFrame, model: NeighbourModel, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without the documents whose score is below ``accept``; columns stay as they are."""
    voters = docs.sparkSession.sparkContext.broadcast(model)
    judged = map_texts(docs, {"__accepted": "boolean"}, lambda texts: {"__accepted": voters.value.score(texts) >= accept},
                       keep=docs.columns)
    return judged.where("__accepted").select(*docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three of four folds of labelled ids."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold_of(F.col("doc_id"), 4) != 2)
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")
