"""SentencePiece encoding and decoding as a relational lattice.

The substrings of the corpus's frequent words, up to the longest piece's length, are
joined with the piece table; the matches are the edges of each word's lattice. A fold
over them follows the model's own rule: of all edges that join two neighbouring pieces
take the best-scored one, until none is left. One pass from the best edge to the worst
does so, because no merge makes a better one possible (``Vocabulary.merges_in_order``).
Documents take these words' ids from a broadcast dictionary of bounded size. All other
words are so rare that sharing them saves nothing: their edges are matched and folded
in the document's own row, so texts are never shuffled.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import Codes, lookup, slices
from tripmetrics.llm.tables import bound_batches, read
from tripmetrics.session import job_folder

SPACE = "▁"
# Stands for a SPACE written in a text itself, which must not read back as a space.
WRITTEN_SPACE = "\uffff"
LONGEST_WORD = 60
BROADCAST_WORDS = 300_000
WORDS_PER_TASK = 50_000
PAIR_SLOTS = 2**22
SLICE_BYTES = 500_000
# Folds a word's sorted edges into the places where its pieces meet; {edges} and {length} stand for the word's.
FOLD = """aggregate(
    transform({edges}, e -> struct(
        shiftleft(shiftleft(1L, cast(e & 63 as int)) + 1, cast(shiftright(e, 6) & 63 as int)) as outer,
        shiftleft(shiftleft(1L, cast(e & 63 as int)) - 2, cast(shiftright(e, 6) & 63 as int)) as inner)),
    shiftleft(1L, {length} + 1) - 1,
    (cuts, e) -> if((cuts & e.outer) = e.outer and bit_count(cuts & e.inner) = 1, cuts - (cuts & e.inner), cuts))"""


def pair_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A slot number for each pair of neighbouring code points."""
    return (left * np.uint32(1021) + right) % np.uint32(PAIR_SLOTS)


@dataclass
class Vocabulary:
    """A piece model's vocabulary: pieces with their scores, and the first of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    first_byte: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model with byte fallback; by default the one in the folder TOKENIZER_DIR names."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [not s for s in special],
                   model.piece_to_id("<0x00>"))

    def best_first(self) -> list[int]:
        """The ids of the ordinary pieces by falling score."""
        return sorted((i for i, ok in enumerate(self.ordinary) if ok), key=lambda i: -self.scores[i])

    def table(self, spark: SparkSession) -> DataFrame:
        """(``piece``, ``rank``): the best-scored piece has rank 0."""
        best = [self.pieces[i] for i in self.best_first()]
        # An Arrow table needs no Python worker on the executors, as a list of rows does.
        return spark.createDataFrame(pa.table({"piece": pa.array(best, pa.string()), "rank": np.arange(len(best))}))

    def merges_in_order(self) -> bool:
        """Whether every piece is put together by merges that only get worse, itself the last and worst.

        What happens between two places where pieces meet does not depend on the text
        around them. So if this holds for each piece alone, it holds in every word.
        """
        rank = {self.pieces[i]: r for r, i in enumerate(self.best_first())}
        none = len(rank)
        for piece in rank:
            parts, last = list(piece), -1
            while len(parts) > 1:
                merge, at = min((rank.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if merge < last or merge == none:
                    return False
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                last = merge
        return True

    def joints(self) -> np.ndarray:
        """Marks, by ``pair_slot``, every pair of neighbouring characters inside a piece.

        A pair that shares a slot with one of these is marked, too; texts are then
        cut in fewer places, which changes no id.
        """
        inner = [(ord(a), ord(b)) for p, ok in zip(self.pieces, self.ordinary) if ok for a, b in zip(p, p[1:])]
        marks = np.zeros(PAIR_SLOTS, bool)
        marks[pair_slot(*np.array(inner, np.uint32).reshape(-1, 2).T)] = True
        return marks

    def bytes_of(self) -> list[bytes]:
        """What each id stands for in a decoded text; control pieces stand for nothing."""
        out = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.ordinary)]
        for b in range(256):
            out[self.first_byte + b] = bytes([b])
        return out


class Words:
    """The shortest parts of several texts that no piece reaches across, called words here.

    A word ends wherever no piece of the vocabulary holds the two characters side by
    side, which is so before every space. Cutting there changes no id. Runs of over
    ``LONGEST_WORD`` characters without such a place are cut at that length.
    """

    def __init__(self, texts: list[str | None], joints: np.ndarray):
        self.runs = Codes([f" {t}" if t else t for t in texts])
        codes = self.runs.codes
        codes = np.where(codes == ord(SPACE), np.uint32(ord(WRITTEN_SPACE)), codes)
        self.runs.codes = codes = np.where(codes == 0x20, np.uint32(ord(SPACE)), codes)
        first = np.ones(len(codes) + 1, bool)
        first[1:-1] = ~joints[pair_slot(codes[:-1], codes[1:])]
        first[self.runs.starts] = True
        first[self.runs.ends] = True
        edge = np.flatnonzero(first)
        starts, ends = edge[:-1], edge[1:]
        after = np.zeros(len(codes) + 1, bool)
        after[self.runs.ends] = True
        starts, ends = starts[~after[starts]], ends[~after[starts]]
        cuts = (ends - starts - 1) // LONGEST_WORD + 1
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        self.starts = np.repeat(starts, cuts) + nth * LONGEST_WORD
        self.ends = np.minimum(self.starts + LONGEST_WORD, np.repeat(ends, cuts))
        self.text = np.searchsorted(self.runs.ends, self.starts, side="right")
        self.hash, self.first, self.word = np.unique(self.runs.hash_runs(self.starts, self.ends), return_index=True,
                                                     return_inverse=True)


def count_words(docs: DataFrame, joints: np.ndarray, text: str = "text") -> DataFrame:
    """Every distinct word of the texts with its number of occurrences (``word``, ``n``)."""

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column(0).to_pylist(), joints)
                joined = words.runs.codes.tobytes().decode("utf-32-le", "surrogatepass")
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([joined[a:b] for a, b in zip(words.starts[words.first], words.ends[words.first])],
                                     pa.string()),
                    "n": np.bincount(words.word, minlength=len(words.hash)).astype(np.int64)})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cut_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` (distinct ``word``, ``n``) with ``cuts``, a number whose bits are the places where pieces meet.

    An edge is packed into one number: its piece's rank by score, where it starts and
    its length, so that sorted edges are in the order of merging. Single characters need
    no edge; each word has one nevertheless, so that words without a merge stay.
    """
    if not vocabulary.merges_in_order():
        raise ValueError("the model's scores do not follow the order of its merges")
    longest = max(len(p) for p, ok in zip(vocabulary.pieces, vocabulary.ordinary) if ok)
    parts = (words.select("word", "n", F.explode(F.expr("sequence(0, greatest(length(word) - 2, 0))")).alias("start"))
             .select("word", "n", "start", F.explode(F.expr(
                 f"sequence(if(start = 0, 1, 2), least({longest}, length(word) - start))")).alias("length"))
             .select("word", "n", "start", "length", F.substring("word", F.col("start") + 1, F.col("length")).alias("piece")))
    # The vocabulary is of fixed size, so every task can hold it.
    edges = (parts.join(F.broadcast(vocabulary.table(words.sparkSession)), "piece", "left")
             .where("rank is not null or length = 1")
             .select("word", "n", F.expr("coalesce(rank, 0) * 4096 + start * 64 + length").alias("edge")))
    lattice = edges.groupBy("word", "n").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    return lattice.select("word", "n", F.expr(FOLD.format(edges="edges", length="length(word)")).alias("cuts"))


class Pieces:
    """Ranks and ids of pieces by the pieces' hashes, to find and spell words inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        ids = np.array(vocabulary.best_first(), np.int32)
        runs = Codes([vocabulary.pieces[i] for i in ids])
        hashes = runs.hash_runs(runs.starts, runs.ends)
        order = np.argsort(hashes)
        self.hashes, self.ranks, self.ids = hashes[order], order, ids[order]
        self.longest, self.first_byte = int((runs.ends - runs.starts).max()), vocabulary.first_byte

    def edges(self, runs: Codes, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """The sorted edges of each word ``[start, end)``, packed as in ``cut_words``."""
        size = ends - starts
        word = np.repeat(np.arange(len(starts)), size)
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        words, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in range(2, self.longest + 1):
            fits = offset + length <= size[word]
            word, offset = word[fits], offset[fits]
            found = lookup(self.hashes, runs.hash_runs(starts[word] + offset, starts[word] + offset + length))
            hit = np.flatnonzero(found >= 0)
            words.append(word[hit])
            edges.append(self.ranks[found[hit]] * 4096 + offset[hit] * 64 + length)
        word, edge = np.concatenate(words), np.concatenate(edges)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(starts)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(edge[np.lexsort((edge, word))]))

    def spell(self, runs: Codes, starts: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each has. A character without a piece is put in bytes."""
        bits = np.unpackbits(cuts.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, at = np.nonzero(bits)
        inside = np.flatnonzero(word[1:] == word[:-1])
        word, start, end = word[inside], starts[word[inside]] + at[inside], starts[word[inside]] + at[inside + 1]
        found = lookup(self.hashes, runs.hash_runs(start, end))
        ids = self.ids[found]
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            chars = [SPACE if c == ord(WRITTEN_SPACE) else chr(c) for c in runs.codes[start[unknown]]]
            spelled = [c.encode("utf-8", "surrogatepass") for c in chars]
            size = np.ones(len(ids), np.int64)
            size[unknown] = [len(b) for b in spelled]
            ids, word = np.repeat(ids, size), np.repeat(word, size)
            ids[np.repeat(found < 0, size)] = np.frombuffer(b"".join(spelled), np.uint8) + np.int32(self.first_byte)
        return ids, np.bincount(word, minlength=len(cuts))


class Dictionary:
    """Words' ids by the words' hashes: ``ids`` holds all lists end to end."""

    def __init__(self, hashes: np.ndarray, lists: list[bytes]):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.frombuffer(b"".join([lists[i] for i in order]), np.int32)
        self.ends = np.cumsum([len(lists[i]) // 4 for i in order], dtype=np.int64)
        self.starts = self.ends - np.diff(self.ends, prepend=0)


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, joints: np.ndarray, most: int) -> Dictionary:
    """The ids of the most frequent words of ``docs``, ``most`` at most."""
    pieces = Pieces(vocabulary)
    spark = docs.sparkSession

    def pack(batches):
        for batch in batches:
            runs = Codes(batch.column("word").to_pylist())
            ids, sizes = pieces.spell(runs, runs.starts, batch.column("cuts").to_numpy())
            offsets = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(runs.hash_runs(runs.starts, runs.ends).view(np.int64)), packed],
                                             ["hash", "ids"])

    folder = job_folder(spark, "pieces")
    # A word seen once is not worth sharing.
    count_words(docs, joints).where("n > 1").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    at_least, held = 2, 0
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > most:
            at_least = row["n"] + 1
            break
    dealt = words.where(F.col("n") >= at_least).repartition(max(1, most // WORDS_PER_TASK), "word")
    # The words of a task are few enough to gather their edges in memory; Spark would
    # otherwise sort and spill every edge once a task has more than 128 words.
    setting = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(10 * WORDS_PER_TASK))
    try:
        found = cut_words(dealt, vocabulary).mapInArrow(pack, "hash long, ids binary").toArrow()
    finally:
        spark.conf.set(setting, before)
    return Dictionary(found["hash"].to_numpy().view(np.uint64), found["ids"].to_pylist())


def encode(docs: DataFrame, vocabulary: Vocabulary, keep=("doc_id", "text"), broadcast_words: int = BROADCAST_WORDS,
           check: bool = False) -> DataFrame:
    """The kept columns with ``ids``, the ids of each text's pieces.

    Null texts have null ids, empty ones an empty list. ``broadcast_words`` bounds
    what every task holds; it has no influence on the ids. With ``check`` each text is
    decoded again where it was encoded, and ``restored`` says whether it came back whole.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    keep = [c for c in keep if c not in (("ids", "restored") if check else ("ids",))]
    needed = [*dict.fromkeys([*keep, "text"])]
    speller = spark.sparkContext.broadcast(Speller(vocabulary.bytes_of())) if check else None
    joints, pieces = vocabulary.joints(), Pieces(vocabulary)
    shared = spark.sparkContext.broadcast(frequent_words(docs, vocabulary, joints, broadcast_words))

    def match(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                rare = rare_words(part.column("text").to_pylist(), joints, shared.value, pieces)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in needed], rare], [*needed, "__rare"])

    def look_up(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                texts = part.column("text").to_pylist()
                ids, ends = encode_texts(texts, joints, shared.value, pieces, part.column("__rare"))
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32),
                                   mask=np.array([*[t is None for t in texts], False]))
                new = {"ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}
                if check:
                    new["restored"] = pa.array([a == b for a, b in zip(speller.value.texts(new["ids"]), texts)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], *new.values()], [*keep, *new])

    rare = "cast(null as array<struct<hash:long,length:int,edges:array<long>>>) as __rare"
    matched = docs.select(*needed).mapInArrow(match, docs.select(*needed, F.expr(rare)).schema)
    cuts = F.expr(f"transform(__rare, w -> struct(w.hash as hash, {FOLD.format(edges='w.edges', length='w.length')} as cuts))")
    added = ["cast(null as array<int>) as ids", *(["cast(null as boolean) as restored"] if check else [])]
    return matched.select(*needed, cuts.alias("__rare")).mapInArrow(look_up, docs.select(*keep, *map(F.expr, added)).schema)


def rare_words(texts: list[str | None], joints: np.ndarray, frequent: Dictionary, pieces: Pieces) -> pa.ListArray:
    """For each text its distinct words outside the dictionary: their hashes, lengths and edges."""
    words = Words(texts, joints)
    outside = lookup(frequent.hashes, words.hash) < 0
    other = np.flatnonzero(outside)
    starts, ends = words.starts[words.first[other]], words.ends[words.first[other]]
    at = np.flatnonzero(outside[words.word])
    text, word = np.divmod(np.unique(words.text[at] * len(words.hash) + words.word[at]), max(1, len(words.hash)))
    pick = pa.array(np.searchsorted(other, word))
    fields = [pa.array(words.hash[other].view(np.int64)), pa.array((ends - starts).astype(np.int32)),
              pieces.edges(words.runs, starts, ends)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [f.take(pick) for f in fields], ["hash", "length", "edges"]))


def encode_texts(texts: list[str | None], joints: np.ndarray, frequent: Dictionary, pieces: Pieces,
                 rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts end to end, and where each text's end."""
    words = Words(texts, joints)
    at = lookup(frequent.hashes, words.hash)
    known, other = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
    start, length = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    start[known], length[known] = frequent.starts[at[known]], (frequent.ends - frequent.starts)[at[known]]
    ids = frequent.ids
    if len(other):
        folded = rare.flatten()
        hashes, first = np.unique(folded.field("hash").to_numpy().view(np.uint64), return_index=True)
        cuts = folded.field("cuts").to_numpy()[first][lookup(hashes, words.hash[other])]
        spelled, sizes = pieces.spell(words.runs, words.starts[words.first[other]], cuts)
        start[other], length[other] = len(ids) + np.cumsum(sizes) - sizes, sizes
        ids = np.concatenate([ids, spelled])
    start, length = start[words.word], length[words.word]
    ends = np.cumsum(length)
    pick = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
    by_text = np.bincount(words.text, length, minlength=len(texts)).astype(np.int64)
    return ids[pick], np.cumsum(by_text)


class Speller:
    """The bytes of every piece end to end, to spell many ids at once."""

    def __init__(self, table: list[bytes]):
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.length = np.array([len(b) for b in table], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def texts(self, lists: pa.Array) -> list[str | None]:
        """Texts from piece ids; the space before a text is left out again."""
        ids = lists.flatten().to_numpy()
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.start[ids] - ends[:-1], length)].tobytes()
        last = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        cuts = ends[np.concatenate([[0], last])].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] if valid else None
                for a, b, valid in zip(cuts, cuts[1:], lists.is_valid().to_pylist())]


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep=("doc_id",)) -> DataFrame:
    """The kept columns with ``decoded``: each text spelled from ``ids``, null for null."""
    keep = [c for c in keep if c != "decoded"]
    speller = encoded.sparkSession.sparkContext.broadcast(Speller(vocabulary.bytes_of()))

    def spelled(batches):
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = speller.value.texts(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(texts, pa.string())],
                                                 [*keep, "decoded"])

    schema = encoded.select(*keep, F.lit(None).cast("string").alias("decoded")).schema
    return encoded.select(*dict.fromkeys([*keep, "ids"])).mapInArrow(spelled, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives the text back."""
    encoded = encode(read(spark, data_dir, "documents"), Vocabulary.load(), keep=["doc_id"], check=True)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")
