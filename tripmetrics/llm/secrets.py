"""Secret scans: pattern findings, and what a character network finds around them.

Three patterns give the base findings: assignments to a secret's name, access key
ids and long hexadecimal strings. A small convolutional network then reads every
other long token that holds a digit, with the characters around it, and adds the
tokens that look like the labelled findings it was trained on. Its threshold keeps
the wanted recall on labelled findings it has not seen. Both come from all documents.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import slices
from tripmetrics.llm.tables import read

KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Other candidates: runs of key characters, at least 16 long, with a digit among them.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
# What the patterns go by is hidden from the network, so that it learns how the secrets themselves look.
KEY_NAME = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\s*[:=]\s*["']?""")
# An unbroken run that mixes letters and digits: a secret or not, nobody has said.
RANDOM_RUN = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{12,}")
# A text without any of these has neither a base finding nor another candidate.
ANY_CANDIDATE = (r"""[0-9]|AKIA[A-Z]{12}|[a-f]{32}"""
                 r"""|(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z+/_.=-]{8}""")

CONTEXT = 16
WIDTH = 64
FILTERS = 24
KERNEL = 5
CLASSES = 12
RECALL = 0.98
# What can hold a candidate at all.
LONG_RUN = "[A-Za-z0-9+/_=-]{16}"
# More findings are learned in parts of about this size side by side, whose weights are averaged after each round.
FINDINGS_PER_PART = 20_000
ROUNDS = 8
STEPS = 4000
LEVELS = 64  # counted steps per unit of the network's output


def base_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each pattern's leftmost non-overlapping matches that are long enough."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of long tokens with a digit, whether or not a pattern finds them too."""
    return [m.span() for m in TOKEN.finditer(text)]


def _class_table() -> np.ndarray:
    """Character classes the network sees: fine enough for keys, blind to the letters of any one language."""
    groups = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
              " \t\r\n", "\"'`", ":=", "+/", "_-", "."]
    table = np.full(128, CLASSES - 1, np.int64)
    for i, group in enumerate(groups):
        table[[ord(c) for c in group]] = i
    return table


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """One row of ``WIDTH`` character classes per span: context, the token's first part, context after it.

    The middle of a token longer than the window is left out; the network still
    sees both of its ends.
    """
    rows = np.full((len(spans), WIDTH), CLASSES - 1, np.int64)
    table = _class_table()
    inner = WIDTH - 2 * CONTEXT
    for row, (start, end) in zip(rows, spans):
        body = text[start:end] if end - start <= inner else text[start:start + inner // 2] + text[end - inner // 2:end]
        seen = text[max(0, start - CONTEXT):start].rjust(CONTEXT) + body + text[end:end + CONTEXT]
        seen = KEY_NAME.sub(lambda m: " " * len(m[0]), seen)
        codes = np.minimum(np.frombuffer(seen.encode("utf-32-le", "surrogatepass"), np.uint32), 127)
        row[:len(codes)] = table[codes]
    return rows


@dataclass
class CharacterNetwork:
    """Embedded character classes, one convolution, the strongest response of each filter, a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    @classmethod
    def start(cls, seed: int = 7) -> CharacterNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (KERNEL, CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        steps = rows.shape[1] - KERNEL + 1
        return sum(self.kernel[k][rows[:, k:k + steps]] for k in range(KERNEL)) + self.bias

    def logits(self, rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return np.zeros(0)
        parts = [rows[i:i + 2000] for i in range(0, len(rows), 2000)]
        return np.concatenate([np.maximum(self.responses(p).max(1), 0) @ self.out + self.offset for p in parts])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(rows) + self.shift, -30, 30)))

    def weights(self) -> np.ndarray:
        return np.concatenate([self.kernel.ravel(), self.bias, self.out, [self.offset]])

    @classmethod
    def of(cls, weights: np.ndarray) -> CharacterNetwork:
        kernel, bias, out, offset = np.split(weights, np.cumsum([KERNEL * CLASSES * FILTERS, FILTERS, FILTERS]))
        return cls(kernel.reshape(KERNEL, CLASSES, FILTERS).copy(), bias.copy(), out.copy(), float(offset[0]))

    def train(self, rows: np.ndarray, labels: np.ndarray, share: float, begin: int = 0, end: int = STEPS, steps: int = STEPS,
              batch: int = 64, rate: float = 0.2, seed: int = 7) -> None:
        """Steps ``begin`` to ``end`` of stochastic gradient descent on the logistic loss.

        Both classes weigh the same; ``share`` is that of label 1 among all findings.
        """
        rng = np.random.default_rng([seed, begin])
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for done in range(begin, end):
            step = rate * (1 - done / steps)
            at = rng.integers(0, len(rows), batch)
            x = rows[at]
            response = self.responses(x)
            peak = response.argmax(1)
            top = np.take_along_axis(response, peak[:, None], 1)[:, 0]
            hidden = np.maximum(top, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.offset, -30, 30)))
            error = (p - labels[at]) * weight[at] / len(at)
            back = error[:, None] * self.out * (top > 0)
            self.out -= step * (hidden.T @ error)
            self.offset -= step * error.sum()
            self.bias -= step * back.sum(0)
            filters = np.broadcast_to(np.arange(FILTERS), peak.shape)
            for k in range(KERNEL):
                seen = np.take_along_axis(x, peak + k, 1)
                np.add.at(self.kernel[k], (seen, filters), -step * back)

    def calibrate(self, logit: np.ndarray, labels: np.ndarray, count: np.ndarray, recall: float) -> None:
        """Fit the probability curve on counted outputs for unseen findings.

        The threshold is even odds, or what keeps ``recall`` if lower.
        """
        w = np.zeros(2)
        x = np.stack([logit, np.ones(len(logit))], 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.clip(np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2),
                                         x.T @ (count * (labels - p)) - 0.1 * w), -2, 2)
        self.slope, self.shift = float(w[0]), float(w[1])
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))[labels == 1]
        order, found = np.argsort(p), count[labels == 1]
        lost = int((found.sum() - 1) * (1 - recall))
        self.threshold = min(0.5, float(p[order][np.searchsorted(found[order].cumsum(), lost, side="right")]))


def overlapping(spans: list[tuple[int, int]], base: list[tuple[int, int, str]]) -> list[bool]:
    """For each span, whether it overlaps a finding of ``base`` (sorted by start)."""
    starts, ends = [s for s, _, _ in base], list(accumulate((e for _, e, _ in base), max))
    before = [bisect_left(starts, e) for _, e in spans]  # findings that start before the span ends
    return [n > 0 and ends[n - 1] > s for n, (s, _) in zip(before, spans)]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Windows of the long tokens of all texts, labelled 1 where a pattern confirms them.

    The patterns' own findings serve as labels; a table of reviewed findings with
    the same columns (``window`` array<tinyint>, ``label`` int) can take their place. Tokens that no
    pattern confirms count as harmless only if they are numbers or made of words; others are left out.
    """
    def find(batches):
        for batch in batches:
            for part in slices(batch):
                out = {"window": [], "label": []}
                column = part.column("text")
                for text in column.filter(pc.match_substring_regex(column, LONG_RUN)).to_pylist():
                    spans = candidates(text)
                    base = base_findings(text) if spans else []
                    known = [(span, secret) for span, secret in zip(spans, overlapping(spans, base))
                             if secret or not RANDOM_RUN.search(text, *span)]
                    out["window"] += windows(text, [span for span, _ in known]).tolist()
                    out["label"] += [int(secret) for _, secret in known]
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("window", pa.list_(pa.int8())),
                                                                        ("label", pa.int32())]))

    return docs.select("text").mapInArrow(find, "window array<tinyint>, label int").distinct()


def _examples(rows) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels of an Arrow table or batch."""
    window = rows.column("window")
    flat = pc.list_flatten(window).to_numpy(zero_copy_only=False) if len(window) else np.zeros(0)
    return flat.astype(np.int64).reshape(-1, WIDTH), np.asarray(rows.column("label").to_numpy(), np.int64)


def fit(findings: DataFrame, recall: float = RECALL) -> CharacterNetwork | None:
    """Train on three quarters of the labelled findings and calibrate on the rest; None if a class is missing.

    Findings stay in their tasks: only weights and counts per output level come together.
    """
    part = F.xxhash64("window")
    marked = findings.select("window", "label", (F.pmod(part, F.lit(4)) == 3).alias("held")).persist()
    try:
        counts = {(r["held"], r["label"]): r["count"] for r in marked.groupBy("held", "label").count().collect()}
        if len(counts) < 4:
            return None
        total = counts[False, 0] + counts[False, 1]
        share, parts = counts[False, 1] / total, -(-total // FINDINGS_PER_PART)
        learned = marked.where(~F.col("held")).select("window", "label", F.pmod(F.xxhash64(part), F.lit(parts)).alias("part"))
        rounds, weights = 1 if parts == 1 else ROUNDS, CharacterNetwork.start().weights()
        for i in range(rounds):
            begin, end = i * STEPS // rounds, (i + 1) * STEPS // rounds

            def train(rows):
                x, y = _examples(rows)
                order = np.lexsort([y, *x.T])
                network = CharacterNetwork.of(weights)
                network.train(x[order], y[order], share, begin, end)
                return pa.table({"part": rows.column("part")[:1], "weights": pa.array([network.weights().tolist()])})

            trained = learned.groupBy("part").applyInArrow(train, "part long, weights array<double>").collect()
            weights = np.mean([r["weights"] for r in sorted(trained, key=lambda r: r["part"])], 0)
        network = CharacterNetwork.of(weights)

        def score(batches):
            for batch in batches:
                x, y = _examples(batch)
                level = np.floor(np.clip(network.logits(x), -1000, 1000) * LEVELS).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"level": level, "label": y.astype(np.int32)})

        seen = marked.where("held").mapInArrow(score, "level int, label int").groupBy("level", "label").count()
        level, labels, count = np.array(sorted(map(tuple, seen.collect())), float).T
        network.calibrate(level / LEVELS, labels, count, recall)
        return network
    finally:
        marked.unpersist()


def findings(text: str, network: CharacterNetwork | None) -> list[tuple[int, int, str]]:
    """All findings in ``text``: every base finding, and other tokens the network accepts."""
    base = base_findings(text)
    spans = candidates(text)
    others = [span for span, known in zip(spans, overlapping(spans, base)) if not known]
    if network is None or not others:
        return base
    accepted = network.probability(windows(text, others)) >= network.threshold
    added = [(s, e, "network") for (s, e), ok in zip(others, accepted) if ok]
    return sorted(base + added, key=lambda f: (f[0], KINDS.index(f[2])))


def scan(docs: DataFrame, network: CharacterNetwork | None, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns with ``findings``: (kind, start, end) in code points, by start, end exclusive.

    Null, empty and clean texts have an empty list; repeated rows have equal lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    keep = [c for c in keep if c != "findings"]
    schema = docs.select(*keep, F.expr("cast(null as array<struct<kind:string,start:long,end:long>>) as findings")).schema

    source = text if text in keep else "__text"

    def run(batches):
        for batch in batches:
            column = batch.column(source)
            possible = pc.fill_null(pc.match_substring_regex(column, ANY_CANDIDATE), False)
            lists = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(possible.to_numpy(zero_copy_only=False)):
                lists[i] = [{"kind": k, "start": s, "end": e} for s, e, k in findings(column[i].as_py(), shared.value)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(lists, pa.list_(item))],
                                             names=[*keep, "findings"])

    needed = [*keep] if source == text else [*keep, F.col(text).alias(source)]
    return docs.select(*needed).mapInArrow(run, schema)


def redact(scanned: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of every finding in ``text``; overlapping findings become one mark."""
    merged = F.aggregate(
        "findings", F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        lambda done, f: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > f["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                     F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                                      F.greatest(F.try_element_at(done, F.lit(-1))["end"], f["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(f["start"].alias("start"), f["end"].alias("end"))))))
    body = F.col(text)
    cleaned = F.aggregate(
        F.reverse(merged), body,
        lambda t, f: F.concat(F.substring(t, F.lit(1), f["start"].cast("int")), F.lit(mark),
                              F.substring(t, (f["end"] + 1).cast("int"), F.length(t))))
    return scanned.withColumn(text, F.when(F.size("findings") > 0, cleaned).otherwise(body)).drop("findings")


def without_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by a mark, and ``n_chars``, if there, counted anew."""
    kept = docs.withColumnRenamed("findings", "__findings")
    clean = redact(scan(kept, network, keep=kept.columns)).withColumnRenamed("__findings", "findings")
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def span_text(spans):
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in every document: counts per pattern, a digest of the base findings and all spans."""
    docs = read(spark, data_dir, "documents")
    found = scan(docs, fit(labelled_findings(docs)))
    count = {k: F.expr(f"cast(size(filter(findings, f -> f.kind = '{k}')) as long)") for k in KINDS}
    base = F.filter("findings", lambda f: f["kind"] != "network")
    return found.select("doc_id", *[count[k].alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("findings")).alias("spans"),
                        count["network"].alias("n_network"))
