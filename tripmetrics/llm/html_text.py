"""HTML extraction that lays text out as a page does.

A tree builder keeps the open elements, closes those whose end tag HTML leaves out
and knows which are hidden. Visible text is emitted with the spacing of its blocks;
lists keep their markers, tables become aligned columns and a choice shows its chosen
option. Hidden is what browsers hide; style sheets are not read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.llm.tables import map_texts, read

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "annotation",
          "annotation-xml", "defs", "desc", "metadata"}
# Any other tag, or text, ends a head whose end tag is left out.
HEAD_ONLY = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Blocks start a new line; those with a margin also leave an empty one.
BLOCKS = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "footer", "form",
          "header", "hgroup", "html", "legend", "li", "main", "nav", "section", "summary", "tr"}
MARGINS = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "menu", "ol", "p", "pre", "table", "ul"}
# An opening tag ends these open elements, looking no further than the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "select": ({"select"}, set()),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
# Longer cells do not widen their column.
WIDEST_COLUMN = 80
# Lists nested deeper are indented no further, and cells of tables nested deeper join the table around;
# otherwise work on a page of unclosed lists or tables would grow with its square.
DEEPEST = 32
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Flow:
    """Text under construction: collapsed white space, and the line breaks due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def break_line(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            words, leads, trails = text, False, False
        else:
            words = " ".join(text.split())
            leads, trails = text[:1].isspace(), text[-1:].isspace()
        if not words:
            self.space = self.space or bool(text)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or leads):
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.space = 0, trails

    def text(self) -> str:
        return "".join(self.parts)


class Page(HTMLParser):
    """Feeds visible text into flows; a table cell has a flow of its own until its table ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.flows = [Flow()]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []
        self.choices: list[list[str]] = []  # the options each open choice shows
        self.several = self.chosen = False

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_ONLY:
            self.end_head()
        if tag == "table" and len(self.tables) == DEEPEST:
            tag = "div"
        ends, within = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in MARGINS or tag in BLOCKS:
            if tag not in IMPLIED_ENDS:
                ends, within = {"p"}, {"td", "th", "li", "table", "button"}
        self.end(ends, within)
        values = dict(attrs)
        concealed = (self.hidden() or tag in HIDDEN or "hidden" in values
                     or bool(INVISIBLE.search(values.get("style") or "")))
        flow = self.flows[-1]
        if not concealed:
            if tag == "br":
                flow.break_line(flow.breaks + 1)
            elif tag in MARGINS or tag in BLOCKS:
                nested = self.lists and tag in ("ul", "ol", "menu")
                flow.break_line(2 if tag in MARGINS and not nested else 1)
            if tag == "img" and values.get("alt"):
                flow.write(f" {values['alt']} ")
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        self.open.append((tag, concealed))
        if concealed:
            return
        if tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.write("  " * min(len(self.lists) - 1, DEEPEST) + ("- " if number is None else f"{number}. "), preformatted=True)
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(Flow())
        elif tag == "select":
            self.choices.append([])
            self.several = "multiple" in values
        elif tag == "option" and self.choices:
            self.flows.append(Flow())
            self.chosen = "selected" in values

    def handle_endtag(self, tag):
        self.end({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element among ``tags``, and all inside it, unless one of ``within`` is nearer."""
        depth = self.innermost(tags)
        if depth >= 0 and depth >= self.innermost(within):
            while len(self.open) > depth:
                self.leave_last()

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.leave_last()

    def leave_last(self) -> None:
        tag, concealed = self.open.pop()
        self.places[tag].pop()
        self.leave(tag, concealed)

    def leave(self, tag: str, concealed: bool) -> None:
        if concealed:
            return
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            text = " ".join(self.flows.pop().text().split("\n"))
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(text)
            return
        if tag == "option" and self.choices:
            text = self.flows.pop().text()
            if self.several:
                self.choices[-1].append(text)
            elif self.chosen or not self.choices[-1]:
                self.choices[-1] = [text]
            return
        if tag == "select":
            self.flows[-1].write(f" {', '.join(self.choices.pop())} ")
        if tag == "table" and self.tables:
            for row in aligned(self.tables.pop()):
                self.flows[-1].break_line(1 if self.flows[-1].breaks < 2 else 2)
                self.flows[-1].write(row, preformatted=True)
        elif tag in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        if tag in MARGINS or tag in BLOCKS:
            self.flows[-1].break_line(2 if tag in MARGINS and not (self.lists and tag in ("ul", "ol", "menu")) else 1)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden():
            self.flows[-1].write(data, bool(self.places.get("pre") or self.places.get("textarea")))

    def finish(self) -> str:
        self.close()
        while self.open:
            self.leave_last()
        return self.flows[0].text().strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as text whose columns start at the same place in every row.

    After a cell that is longer than its column the row goes on in a new line, at the
    next column's place.
    """
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            if len(cell) <= WIDEST_COLUMN:
                widths[i] = max(widths[i], len(cell))
    starts = [0, *accumulate(w + 2 for w in widths)]
    lines = []
    for row in rows:
        parts, at = [], 0
        for start, cell in zip(starts, row):
            if cell:
                parts += ["\n" + " " * start if at and at + 2 > start else " " * (start - at), cell]
                at = start + len(cell)
        if parts:
            lines.append("".join(parts).rstrip())
    return lines


def visible_text(html: str | None) -> str | None:
    """The visible text of a page; None for None, empty where nothing is visible."""
    if html is None:
        return None
    page = Page()
    page.feed(html)
    return page.finish()


def extract(pages: DataFrame, html: str = "html", keep=("page_id", "url")) -> DataFrame:
    """The kept columns with ``text``: null for null HTML, empty for an empty page; repeated rows stay."""
    return map_texts(pages, {"text": "string"}, lambda found: {"text": [visible_text(h) for h in found]}, keep, html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text."""
    return extract(read(spark, data_dir, "pages"))
