"""Benchmark decontamination by templates: finds items even where numbers, names and units were changed.

Numbers, units and names become typed placeholders, neighbouring ones of a type a single
one. Every window of a document's template is joined by hash with the windows of the
benchmark's. A document holds an item if enough of the item's windows follow each other
in the item's order, with no more than a few words put in or left out between them, and
if each name of the item has one counterpart throughout. Numbers and units may have
several, because two of them can be equal in the item by chance.

Hashes alone are searched first. Only texts that share enough windows with an item are
then looked at word by word, stretch by stretch, so a text that repeats an item thousands
of times costs no more per word than any other.

Items too short for a template, or made up of placeholders almost wholly, are found by
their exact words. In scripts written without spaces every character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.stats import bounded_broadcast, small_enough
from tripmetrics.llm.shingles import once, window_hashes
from tripmetrics.llm.tables import read

WINDOW = 5
COVERAGE = 0.5
STRETCH = 4
LEAST_LITERALS = 2
# Units of measure and currency that stand for one another in a re-parameterised question.
UNITS = ["cents", "centimeters", "cm", "days", "dollars", "euros", "feet", "ft", "grams", "hours", "inches", "kg",
         "kilograms", "kilometers", "km", "kmh", "liters", "meters", "miles", "minutes", "ml", "mm", "months", "mph",
         "pounds", "seconds", "weeks", "yards", "years"]
NAME_MARK = "\x01"
# Characters that end a sentence, and others that stand between words. Full stops and commas do at a word's end.
ENDS = "!?:"
BREAKS = ";\"'()[]{}<>|*#$%&\t\n\x0b\x0c\r\u3000\u3001\u3002\u300a\u300b\u300c\u300d\uff01\uff08\uff09\uff0c\uff1a\uff1b\uff1f"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, and a quick test for them.
UNSPACED = (r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            r"\x{20000}-\x{323af}]")
FAR = r"[\u0e00-\x{323af}]"


def words_of(text: Column) -> Column:
    """Lower-case words; one that is capitalised inside a sentence (a name) starts with ``NAME_MARK``.

    Digits with separators between them stay one word. Each character of a script
    without spaces is a word.
    """
    body = F.coalesce(text, F.lit(""))
    plain = (F.length(body) == F.octet_length(body)) | ~body.rlike(FAR)
    body = F.when(plain, body).otherwise(F.regexp_replace(body, UNSPACED, " $0 "))
    for end in ENDS:
        body = F.replace(body, F.lit(end), F.lit(". "))
    body = F.concat(F.translate(body, BREAKS, " " * len(BREAKS)), F.lit(" "))
    # Commas at a word's end go, and full stops there (up to four) become one word of their own.
    for old, new in ((", ", " "), ("..", "."), ("..", "."), (". ", " . ")):
        body = F.replace(body, F.lit(old), F.lit(new))
    parts = F.array_remove(F.split(body, " "), "")

    def marked(tokens: Column) -> Column:
        def word(token: Column, i: Column) -> Column:
            first = F.substring(token, 1, 1)
            name = ((F.lower(token) != token) & (F.lower(first) != first) & (i > 0)
                    & (F.get(tokens, i - 1) != "."))
            return F.when(name, F.concat(F.lit(NAME_MARK), F.lower(token))).otherwise(F.lower(token))
        return F.transform(tokens, word)

    return F.array_remove(once(parts, marked), ".")


def slot(word: Column) -> Column:
    """The type of placeholder that ``word`` takes, or NULL for an ordinary word."""
    first = F.substring(word, 1, 1)
    return (F.when(first == NAME_MARK, "<name>").when((first >= "0") & (first <= "9"), "<number>")
            .when(word.isin(UNITS), "<unit>"))


def element_hashes(words: Column) -> Column:
    """A hash for each word, and for each placeholder that of its type."""
    return F.transform(words, lambda w: F.xxhash64(F.coalesce(slot(w), w)))


def begins(hashes: Column, i: Column) -> Column:
    """Whether element ``i`` is part of the template: all but placeholders that follow one of their type."""
    held = [F.xxhash64(F.lit(kind)) for kind in ("<name>", "<number>", "<unit>")]
    here = F.get(hashes, i)
    return ~here.isin(held) | (i == 0) | (here != F.get(hashes, i - 1))


def hashes_of_windows(template: Column, window: int) -> Column:
    """One hash for every run of ``window`` elements of a template."""
    starts = F.slice(template, F.lit(1), F.greatest(F.size(template) - window + 1, F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(template, i + k) for k in range(1, window)]))


def window_search(rows: DataFrame, text: str, window: int = WINDOW) -> DataFrame:
    """(text_key, hash) of every window of each text's template, with nothing else of the text."""
    template = once(element_hashes(words_of(F.col(text))), lambda hashes: F.filter(hashes, lambda h, i: begins(hashes, i)))
    # The key is hashed first, or it would be computed for every window. An outer explosion is used
    # because Spark puts a filter for empty arrays below others, which would do all the work twice.
    return (rows.select(F.xxhash64(text).alias("text_key"), once(template, lambda t: hashes_of_windows(t, window)).alias("all"))
            .select("text_key", F.explode_outer("all").alias("hash")).where(F.col("hash").isNotNull()))


def template_windows(rows: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """(``key``, text_key, position, hash, start, part) of every window of each text's template.

    ``part`` holds the window's own words, the first one where neighbouring placeholders of one
    type are taken together, and ``start`` the place of its first word in the text. Null and empty
    texts, and templates shorter than a window, have none.
    """
    starts = once(F.col("hashes"), lambda hashes: F.filter(F.transform(hashes, lambda h, i: i), lambda i: begins(hashes, i)))
    places = F.transform(hashes_of_windows(F.col("template"), window), lambda h, i: F.struct(
        i.alias("position"), h.alias("hash"), F.get("starts", i).alias("start"),
        F.transform(F.slice("starts", i + 1, F.lit(window)), lambda j: F.get("words", j)).alias("part")))
    return (rows.select(key, F.xxhash64(text).alias("text_key"), words_of(F.col(text)).alias("words"))
            .withColumn("hashes", element_hashes(F.col("words")))
            .withColumn("starts", starts)
            .withColumn("template", F.transform("starts", lambda i: F.get("hashes", i)))
            .select(key, "text_key", F.inline_outer(places)).where(F.col("hash").isNotNull()))


def runs_of(hits: Column) -> Column:
    """Windows that follow each other in item and document alike, as one run each, by their end in the document.

    ``hits`` are sorted by shift (place in the document less place in the item) and place in the item.
    """
    def edges(step: int) -> Column:
        def is_edge(hit: Column, i: Column) -> Column:
            other = F.get(hits, i + step)
            return F.coalesce((other["shift"] != hit["shift"])
                              | (other["item_position"] != hit["item_position"] + step), F.lit(True))
        return F.filter(hits, is_edge)

    return F.array_sort(F.zip_with(edges(-1), edges(1), lambda a, b: F.struct(
        (b["shift"] + b["item_position"]).alias("to"), b["item_position"].alias("last"),
        a["item_position"].alias("first"), a["shift"].alias("shift"))))


def chains_of(runs: Column, windows: Column, least: Column) -> Column:
    """Chains of runs in the item's order that hold ``least`` windows or more, the longest from each start.

    From one run to the next the shift changes by half the item's windows at most.
    Among equally long chains the one with the smallest changes is taken.
    """
    part = "struct<shift:int,first:int,last:int>"
    chain = f"struct<found:int,drift:int,start:int,to:int,last:int,shift:int,parts:array<{part}>>"

    def chained(run: Column, first: Column, found: Column, drift: Column, start: Column, parts: Column) -> Column:
        here = F.array(F.struct(run["shift"].alias("shift"), first.alias("first"), run["last"].alias("last")))
        return F.struct((found + run["last"] - first + 1).alias("found"), drift.alias("drift"), start.alias("start"),
                        run["to"].alias("to"), run["last"].alias("last"), run["shift"].alias("shift"),
                        F.concat(parts, here).alias("parts")).cast(chain)

    def longer(run: Column, c: Column) -> Column:
        # Where a run begins before the chain ends, only its rest is added.
        first = F.greatest(run["first"], c["last"] + 1, c["to"] - run["shift"] + 1)
        return chained(run, first, c["found"], c["drift"] - F.abs(run["shift"] - c["shift"]), c["start"], c["parts"])

    def add(state: Column, run: Column) -> Column:
        before = F.filter(state["live"], lambda c: (c["last"] < run["last"]) & (c["to"] < run["to"])
                          & (F.abs(run["shift"] - c["shift"]) * 2 <= windows))
        alone = chained(run, run["first"], F.lit(0), F.lit(0), -(run["shift"] + run["first"]),
                        F.expr(f"cast(array() as array<{part}>)"))
        best = F.array_max(F.concat(F.array(alone), F.transform(before, lambda c: longer(run, c))))
        # Chains that ended further back than any next run may lie are done with.
        live = F.filter(state["live"], lambda c: c["to"] >= run["to"] - 3 * windows)
        return once(best, lambda b: F.struct(
            F.concat(live, F.array(b)).alias("live"),
            F.when(b["found"] >= least, F.concat(state["done"], F.array(b))).otherwise(state["done"]).alias("done")))

    none = F.expr(f"cast(array() as array<{chain}>)")
    done = F.aggregate(runs, F.struct(none.alias("live"), none.alias("done")), add, lambda state: state["done"])
    return once(done, lambda all_: F.filter(
        all_, lambda c: ~F.exists(all_, lambda d: (d["start"] == c["start"]) & (d > c))))


def exact_copies(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame | None:
    """The columns of ``contaminated`` for documents that hold all words of an item in a row; None without items.

    Case does not count. An item of a single word is held only by a document without
    any other, because the word alone does not tell that the item is meant.
    """
    def plain(text: str) -> Column:
        return F.transform(words_of(F.col(text)), lambda w: F.ltrim(w, F.lit(NAME_MARK)))

    def starts(words: str, width: int) -> Column:
        return window_hashes(F.transform(words, lambda w: F.xxhash64(w)), width)

    length = F.least(F.size("item_words"), F.lit(window))
    items = bounded_broadcast(items.select("item_id", plain("text").alias("item_words")).where(F.size("item_words") > 0)
                              .distinct().withColumn("width", length))
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    if not widths:
        return None
    # The first words are joined by hash, the others compared where those agree.
    key = F.coalesce(*[F.when(F.col("width") == k, F.get(starts("item_words", k), F.lit(0))) for k in widths])

    def placed(width: int) -> Column:
        return F.transform(starts("words", width), lambda h, i: F.struct(
            i.alias("position"), F.lit(width).alias("width"), h.alias("hash")))

    size = F.size("item_words")
    return (docs.select("doc_id", plain("text").alias("words"))
            .select("doc_id", "words", F.inline(F.flatten(F.array(*map(placed, widths)))))
            .join(items.withColumn("hash", key), ["width", "hash"])
            .where((F.slice("words", F.col("position") + 1, size) == F.col("item_words"))
                   & ((size > 1) | (F.size("words") == 1)))
            .groupBy("doc_id", "item_id").agg(F.min("position").alias("position"))
            .select("doc_id", "item_id", "position", F.lit(1.0).alias("coverage"), F.lit(0).alias("changed_slots")))


def suspects(docs: DataFrame, items: DataFrame, least: Column, window: int) -> DataFrame:
    """``docs`` (with ``text_key``) whose text shares at least ``least`` different windows with one item.

    If these are too many to send their keys to all tasks, every document is a suspect: the
    closer look then takes longer, but texts are never moved between tasks.
    """
    shared = (window_search(docs, "text", window).join(items.select("item_id", "item_position", "hash", "windows"), "hash")
              .groupBy("text_key", "item_id", "windows").agg(F.count_distinct("item_position").alias("n"))
              .where(F.col("n") >= least).select(F.col("text_key").alias("__key")).distinct())
    keys, small = small_enough(shared)
    return docs.join(F.broadcast(keys), F.xxhash64("text") == F.col("__key"), "left_semi") if small else docs


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, position, coverage, changed_slots.

    ``coverage`` is the share of the item's windows found in order, within a stretch of at most
    ``STRETCH`` times the item's windows; ``position`` is the word at which the item starts. Of
    several places the best is given, the first among equals. Repeated documents count once. Windows
    need ``LEAST_LITERALS`` ordinary words at least; items without such a window are found by ``exact_copies``.
    """
    items = (template_windows(benchmark.where(F.col("item_id").isNotNull()), "item_id", "text", window)
             .select("item_id", F.col("position").alias("item_position"), "hash", F.col("part").alias("item_words"),
                     F.col("start").alias("item_start"))
             .where(F.size(F.filter("item_words", lambda w: slot(w).isNull())) >= LEAST_LITERALS)
             .dropDuplicates(["item_id", "item_position"]))
    total = items.groupBy("item_id").agg(F.count("*").cast("int").alias("windows"))
    items = bounded_broadcast(items.join(total, "item_id"))
    values = F.filter(F.arrays_zip("item_words", F.col("part").alias("doc_words")), lambda p: slot(p["item_words"]).isNotNull())
    hit = F.struct((F.col("position") - F.col("item_position")).alias("shift"), "item_position",
                   (F.col("start") - F.col("item_start")).alias("start"), values.alias("values"))
    least = F.ceil(F.col("windows") * coverage).cast("int")
    distinct = F.size(F.array_distinct(F.transform("hits", lambda h: h["item_position"])))
    # Two neighbouring stretches are searched together, so whatever fits into one is found whole.
    stretch = F.floor(F.col("position") / (STRETCH * F.col("windows")))
    found = (template_windows(suspects(docs, items, least, window), "doc_id", "text", window).join(items, "hash")
             .withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
             .groupBy("doc_id", "text_key", "item_id", "windows", "stretch")
             .agg(F.sort_array(F.collect_set(hit)).alias("hits"))
             .where(distinct >= least)
             .withColumn("runs", runs_of(F.col("hits")))
             .withColumn("chain", F.explode(chains_of(F.col("runs"), F.col("windows"), least)))
             .withColumn("hits", F.filter("hits", lambda h: F.exists("chain.parts", lambda p: (
                 (p["shift"] == h["shift"]) & h["item_position"].between(p["first"], p["last"])))))
             .withColumn("values", F.array_distinct(F.flatten(F.transform("hits", lambda h: h["values"])))))
    names = F.filter("values", lambda p: slot(p["item_words"]) == "<name>")
    consistent = F.size(names) == F.size(F.array_distinct(F.transform(names, lambda p: p["item_words"])))
    changed = F.size(F.filter("values", lambda p: p["item_words"] != p["doc_words"]))
    first = F.array_min(F.transform("hits", lambda h: F.struct(h["item_position"], h["start"].alias("start"))))["start"]
    best = F.max(F.struct((F.col("chain.found") / F.col("windows")).alias("coverage"), (-first).alias("at"),
                          changed.alias("changed")))
    changed_items = (found.where(consistent).groupBy("doc_id", "item_id")
                     .agg(best.alias("best"))
                     .select("doc_id", "item_id", (-F.col("best.at")).alias("position"), "best.coverage",
                             F.col("best.changed").alias("changed_slots")))
    others = (benchmark.where(F.col("item_id").isNotNull())
              .join(items.select("item_id").distinct(), "item_id", "left_anti"))
    copies = exact_copies(docs, others, window)
    return changed_items if copies is None else changed_items.unionByName(copies)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents with a null id are kept."""
    held = bounded_broadcast(contaminated(docs, benchmark).select("doc_id").distinct())
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and where it starts."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
