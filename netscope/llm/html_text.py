"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the share of
characters and tags that belong to links (Sun et al., "DOM Based Content Extraction via Text
Density"). The thinnest element between the body and the densest element sets a threshold;
among elements at least that dense, the one whose children's densities add up to most holds
the main text. Headings above it on its path belong to it, and inside an article or main
element all of that does. Elements that are by their kind or name something else (menus,
adverts, forms, reader comments) don't count. Names can mislead, as can forms around a whole
page: such an element stays if the longest article or nearly all of the text is in it.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.batches import text_slices

# A quote opens a value only right after an equals sign.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody",
          "tfoot", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open element of the named kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}} | {b: {"p"} for b in BLOCKS - {
            "li", "dt", "dd", "tr", "body", "html", "tbody", "thead", "tfoot"}}
APART = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "search", "object", "canvas",
         "audio", "video"}
# Words in a class, id or role that name something other than the article.
APART_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "alertdialog", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
               "disqus", "footer", "gdpr", "masthead", "menu", "menubar", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "respond",
               "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
               "toolbar", "widget"}
# Elements that can be a part of a page. Others may be named after what they say, as headings are.
PARTS = {"article", "center", "details", "div", "dl", "fieldset", "figure", "header", "ins", "li", "main", "ol", "section",
         "table", "td", "ul"}
NEVER_APART = {"html", "body", "article", "main"}
# Words that make a name tell what else is on the page: "has-sidebar".
ABOUT_OTHERS = {"has", "no", "with", "without"}
# An element with more than this share of the page's text is no mere part of it, if its whole
# name is one of the above, or only a word in its name.
WHOLE_NAME, WORD_IN_NAME = 0.9, 0.5


def apart_share(tag: str, attributes: str) -> float | None:
    """Up to which share of the text an element stands apart by its attributes; None if it doesn't."""
    share = None
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return WHOLE_NAME
        if tag in PARTS and name.lower() in ("class", "id", "role"):
            for own in value.strip("\"'").split():
                words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", own).lower()))
                if own.lower() in APART_NAMES:
                    return WHOLE_NAME
                if APART_NAMES & words and not ABOUT_OTHERS & words:
                    share = WORD_IN_NAME
    return share


class Page:
    """Elements in page order. Each holds what lies below it: characters, tags, and those of links."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends = ["body"], [-1], [0]
        self.runs: list[tuple[int, str | None]] = []  # (element, text), or None where a block begins or ends
        self.apart: dict[int, float] = {}  # elements that seem to stand apart, and up to which share of the text
        self._read(source)
        if self.apart:
            self._drop_apart()
        n = len(self.tags)
        self.chars, self.count, self.link_chars, self.link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        inside = [tag == "a" for tag in self.tags]
        for i in range(1, n):
            inside[i] = inside[i] or inside[self.parents[i]]
            self.link_tags[i] = int(self.tags[i] == "a")
        for i, text in self.runs:
            if text:
                size = len("".join(text.split()))
                self.chars[i] += size
                self.link_chars[i] += size * inside[i]
        for i in range(n - 1, 0, -1):
            for below in (self.chars, self.count, self.link_chars, self.link_tags):
                below[self.parents[i]] += below[i]

    def _read(self, source: str) -> None:
        stack, skipped, at = [0], 0, 0  # skipped: open elements that stand apart, and theirs
        names = ["body"]
        while True:
            token = TOKEN.search(source, at)
            text = source[at:token.start() if token else len(source)]
            if text and not skipped:
                self.runs.append((stack[-1], text))
            if not token:
                break
            at = token.end()
            tag = (token[2] or "").lower()
            if not tag:
                continue
            if token[1]:
                for depth in range(len(names) - 1, 0, -1):
                    if names[depth] == tag:
                        skipped = self._close(stack, names, depth, skipped)
                        break
                    if names[depth] in BLOCKS and tag not in BLOCKS:
                        break
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag in ("html", "body"):
                tag_ends = {"head"}
            else:
                tag_ends = ENDS.get(tag, ())
            for depth in range(len(names) - 1, 0, -1):
                if names[depth] in tag_ends:
                    skipped = self._close(stack, names, depth, skipped)
                elif names[depth] in BLOCKS - {"p"}:
                    break
            if tag in ("html", "body"):
                continue
            if tag in VOID or token[3].endswith("/") and tag not in BLOCKS:
                if not skipped:
                    self.runs.append((stack[-1], None if tag == "hr" else " " if tag == "br" else ""))
                continue
            names.append(tag)
            if skipped or tag in APART or tag == "header" and not {"article", "main"} & set(names):
                skipped += 1
                continue
            share = WHOLE_NAME if tag == "form" else apart_share(tag, token[3]) if token[3] else None
            if share:
                self.apart[len(self.tags)] = share
            self.tags.append(tag)
            self.parents.append(stack[-1])
            self.ends.append(0)
            stack.append(len(self.tags) - 1)
            self.runs.append((stack[-1], None if tag in BLOCKS else " " if tag in ("td", "th") else ""))
        self._close(stack, names, 0, skipped)

    def _drop_apart(self) -> None:
        """Take out the elements that stand apart, with all that is in them."""
        chars = [0] * len(self.tags)
        for i, text in self.runs:
            if text:
                chars[i] += len("".join(text.split()))
        for i in range(len(chars) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
        articles = [i for i, tag in enumerate(self.tags) if tag in ("article", "main") and i not in self.apart]
        longest = max(articles, key=chars.__getitem__, default=-1)
        place, kept = [-1] * len(chars), []  # new numbers of elements
        for i, parent in enumerate(self.parents):
            apart = (i in self.apart and self.tags[i] not in NEVER_APART and not i < longest < self.ends[i]
                     and chars[i] <= self.apart[i] * chars[0])
            if not i or place[parent] >= 0 and not apart:
                place[i] = len(kept)
                kept.append(i)
        self.runs = [(place[i], text) for i, text in self.runs if place[i] >= 0]
        self.tags, self.parents, self.ends = ([self.tags[i] for i in kept], [place[self.parents[i]] if i else -1 for i in kept],
                                              [bisect_left(kept, self.ends[i]) for i in kept])

    def _close(self, stack: list[int], names: list[str], depth: int, skipped: int) -> int:
        """End all open elements from ``depth`` on; returns how many skipped ones are still open."""
        while len(names) > depth:
            tag = names.pop()
            if skipped:
                skipped -= 1
                continue
            i = stack.pop()
            self.ends[i] = len(self.tags)
            if tag in BLOCKS:
                self.runs.append((i, None))
        return skipped

    def density(self, i: int) -> float:
        """Characters per tag, adjusted for links."""
        chars, tags = self.chars[i], self.count[i]
        if not chars:
            return 0.0
        links, link_tags = self.link_chars[i], self.link_tags[i]
        base = math.log(chars / max(1, chars - links) * links + self.link_chars[0] / max(1, self.chars[0]) * chars + math.e)
        return chars / tags * math.log(max(1.0, chars / max(1, links) * tags / max(1, link_tags))) / math.log(base + 1)

    def main_text(self) -> str:
        if not self.chars[0]:
            return ""
        density = [self.density(i) for i in range(len(self.tags))]
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parents[i]] += density[i]
        path = [max(range(len(density)), key=density.__getitem__)]
        while path[-1]:
            path.append(self.parents[path[-1]])
        least = min(density[i] for i in path)
        best = max((i for i in range(len(sums)) if density[i] >= least), key=lambda i: (sums[i], -i))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        for i in reversed(path):
            if self.tags[i] in ("article", "main"):
                return self._text([(i, self.ends[i])])
        titles = [(i, self.ends[i]) for i in range(best) if self.tags[i] in HEADINGS and self.parents[i] in path]
        return self._text([*titles, (best, self.ends[best])])

    def _text(self, chosen: list[tuple[int, int]]) -> str:
        keep = [False] * len(self.tags)
        for first, end in chosen:
            keep[first:end] = [True] * (end - first)
        blocks, block = [], []
        for i, text in self.runs:
            if text is None:
                blocks.append("".join(block))
                block = []
            elif keep[i]:
                block.append(text)
        blocks.append("".join(block))
        clean = (" ".join(html.unescape(b).split()) for b in blocks)
        return "\n".join(b for b in clean if b)


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, the columns of ``keep``, text) of every page.

    Blocks of the text are joined by line ends; white space inside a block is one space. A
    null or empty page, and one without text, gives an empty text. Text outside any tag
    counts as the body's. Repeated rows keep a row each; an empty table gives no rows.
    """
    def batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts):
            texts = [Page(source).main_text() for source in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["kept", "text"])

    rows = pages.select(F.struct(F.col(id_col).alias("id"), *keep).alias("kept"), F.col(html_col).alias("html"))
    return rows.mapInArrow(batch, f"kept {rows.schema['kept'].dataType.simpleString()}, text string").select("kept.*", "text")
