"""Main text of web pages with a tree-structured graphical model.

Every block element of a page is a node that is content or is not.  A node's
potential comes from its class names, length, share of link text and the amount of
prose that stands directly in it; a potential
between parent and child says how often an element of this kind is content within
content, and within something else.  Messages pass once up and once down the tree
and give each node's probability of being content, its marginal.

The model is trained from labelled pages: those whose markup says where the
article is (``article``, ``main``, ``itemprop="articleBody"``).  Nodes within it
are content but for menus, forms, notices, adverts and comments.  Each of them is
learned in three forms: as it is, with its article in a plain ``div``, and with the
article's parts directly in the element around it.  The model learns from a
bounded number of pages and applies to pages with and without such markup.  Pages
in common layouts, written by rule, are learned with them, so that the model knows
parts which the given pages lack.

Null and empty pages have empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from copy import copy
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import read_table

#: Labelled pages to learn from, at most about.
SAMPLE = 4000
#: The most that size or links count for, in log odds.
WEAK = 1.0
#: The most that the amount of prose counts for, in log odds.
PROSE = 3.0

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|textarea|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<rest>(?>[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: An element of the first kind ends open ones of the second, up to one of the third.
_ENDS = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}), "body": ({"head"}, {"html"}),
}
_P = ({"p"}, {"td", "th", "li", "div", "article", "section", "button"})
_PROSE = frozenset("p li dt dd tr td th tbody table h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl hr".split())
_VOID = frozenset(["hr"])
_ARTICLE = frozenset(["article", "main", "articlebody"])
_ASIDE_TAGS = frozenset("nav aside footer form button dialog menu head fieldset".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments cookie disqus footer login menu nav navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar widget".split()
)


class Page:
    """Block elements of a page in order, each after its parent, and its blocks of text."""

    def __init__(self, html: str):
        self.parent, self.tags, self.words = [-1], ["#page"], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self.length, self.linked = [0], [0]
        self._text: list[str] = []
        stack, at, in_link = [0], 0, False
        for m in _MARKUP.finditer(html):
            self._add(html[at : m.start()], stack[-1], in_link)
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                in_link = not m["close"]
            elif tag in _BLOCKS:
                self._flush(stack[-1])
                in_link = False
                if m["close"]:
                    self._close(stack, tag)
                else:
                    self._open(stack, tag, m["rest"])
        self._add(html[at:], stack[-1], in_link)
        self._flush(stack[-1])
        #: Text outside links that stands in a node or in its own paragraphs, lists and tables.
        self.prose = [size - linked for size, linked in zip(self.length, self.linked)]
        for k in range(len(self.parent) - 1, 0, -1):
            if self.tags[k] in _PROSE:
                self.prose[self.parent[k]] += self.prose[k]
            self.length[self.parent[k]] += self.length[k]
            self.linked[self.parent[k]] += self.linked[k]

    def _add(self, text: str, node: int, in_link: bool) -> None:
        if text:
            self._text.append(unescape(text) if "&" in text else text)
            size = len(text.strip())
            self.length[node] += size
            self.linked[node] += size * in_link

    def _flush(self, node: int) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                self.blocks.append((node, text))

    def _open(self, stack: list[int], tag: str, rest: str) -> None:
        ends, within = _ENDS.get(tag, _P)
        for k in range(len(stack) - 1, 0, -1):
            if self.tags[stack[k]] in within:
                break
            if self.tags[stack[k]] in ends:
                del stack[k:]
                if tag in ("li", "p"):
                    break
        names = " ".join(_NAMES.findall(rest)).lower() if rest else ""
        self.parent.append(stack[-1])
        self.tags.append(tag)
        if tag in _ARTICLE:  # says as much as a class name
            names += f" {tag}"
        self.words.append(frozenset(_WORD.findall(names)) if names else frozenset())
        self.length.append(0)
        self.linked.append(0)
        if tag not in _VOID:
            stack.append(len(self.tags) - 1)

    def _close(self, stack: list[int], tag: str) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if self.tags[stack[k]] == tag:
                del stack[k:]
                return

    def features(self) -> list[list[str]]:
        """Class names of each node, and for containers also length, share of links and prose.
        Paragraphs and the like are judged by what they stand in: many of them are
        alike, and each would count as evidence of its own."""
        return [
            [f"name {w}" for w in words]
            + ([] if tag in _PROSE else [f"size {size.bit_length()}", f"links {4 * linked // size if size else 5}", f"prose {prose.bit_length()}"])
            for tag, words, size, linked, prose in zip(self.tags, self.words, self.length, self.linked, self.prose)
        ]

    def labels(self) -> list[int] | None:
        """1 for nodes that the page marks as its article, else 0; None if it marks nothing."""
        out, aside = [0], [False]
        for k in range(1, len(self.tags)):
            up, tag, words = self.parent[k], self.tags[k], self.words[k]
            aside.append(aside[up] or tag in _ASIDE_TAGS or bool(words & _ASIDE_WORDS))
            out.append(int(not aside[k] and (out[up] or bool(words & _ARTICLE))))
        return out if any(out) else None

    def forms(self, labels: list[int]) -> Iterator[tuple[Page, list[int], set[int]]]:
        """This page, then with plain ``div`` elements where it marks its article, then
        without these elements: page, labels and the nodes that are left out."""
        yield self, labels, set()
        marks = {k for k, label in enumerate(labels) if label and self.words[k] & _ARTICLE}
        plain = copy(self)
        plain.tags = ["div" if k in marks else tag for k, tag in enumerate(self.tags)]
        plain.words = [frozenset() if k in marks else words for k, words in enumerate(self.words)]
        yield plain, labels, set()
        outer = {k for k in marks if not labels[self.parent[k]]}
        bare, labels = copy(plain), labels.copy()
        bare.parent = [self.parent[up] if up in outer else up for up in self.parent]
        bare.prose = self.prose.copy()
        for k in outer:
            labels[self.parent[k]] = 1
            bare.prose[self.parent[k]] += self.prose[k]
        yield bare, labels, outer


def _typical_pages() -> Iterator[str]:
    """Pages made up to show the usual parts around and within an article."""
    line = "A sentence of the usual length, as people write them, that ends here."
    parts = [f'<div class="{w}"><p>{line}</p><p>Short.</p></div><div id="{w}">{line}</div><ul class="{w}"><li><a href="#">More</a></li></ul>' for w in sorted(_ASIDE_WORDS)]
    prose = f"<h1>Title</h1><p>{line} {line}</p><h2>Part</h2><p>{line}</p><ul><li>One</li><li>{line}</li></ul><blockquote><p>{line}</p></blockquote><table><tr><td>1</td></tr></table>" * 3
    for k, part in enumerate(parts):
        opened, closed = (("<article>", "</article>"), ('<div class="post content entry story text body" itemprop="articleBody">', "</div>"), ("<main><div>", "</div></main>"))[k % 3]
        yield (
            f"<html><head><title>Title</title></head><body><header><p>Site</p></header><nav><ul><li><a href='#'>Home</a></li></ul></nav>{part}"
            f"{opened}{prose}{part}<form><p>Name</p></form><div><p>{line}</p></div>{closed}<aside><h3>Also</h3><p>{line}</p></aside><footer><p>{line}</p></footer></body></html>"
        )


def count_page(html: str) -> Counter:
    """Features by label, and labels of children by their tag and their parent's label."""
    page = Page(html)
    labels = page.labels()
    if not labels:
        return Counter()
    counts: Counter = Counter()
    for form, labels, left_out in page.forms(labels):
        features = form.features()
        for k, label in enumerate(labels):
            if k not in left_out:
                counts.update((f, label) for f in features[k])
                counts["node", label] += 1
                if k:
                    counts[f"> {labels[form.parent[k]]} {form.tags[k]}", label] += 1
    return counts


class Model:
    """Potentials of nodes and of parent and child, from counts in labelled pages."""

    def __init__(self, counts: Counter):
        typical = sum((count_page(html) for html in _typical_pages()), Counter())
        weight = max(1.0, 0.05 * (counts[("node", 0)] + counts[("node", 1)]) / (typical[("node", 0)] + typical[("node", 1)]))
        counts = Counter({k: counts[k] + weight * typical[k] for k in {*counts, *typical}})
        names = {f for f, _ in counts}
        # every node can have names, only containers have the others
        nodes = {kind: [sum(n for (f, label), n in counts.items() if label == k and f.startswith(among)) for k in (0, 1)] for kind, among in (("name", "node"), ("size", "size "), ("links", "size "), ("prose", "size "))}
        # sizes and links say less than names do
        most = {"name": 30.0, "size": WEAK, "links": WEAK, "prose": PROSE}
        self.odds = {}
        for f in names:
            kind = f.split()[0]
            if kind in most:
                x = log((counts[(f, 1)] + 1) / (nodes[kind][1] + 2)) - log((counts[(f, 0)] + 1) / (nodes[kind][0] + 2))
                self.odds[f] = max(-most[kind], min(most[kind], x))
        self.below = {tag: self._chances(counts, tag) for tag in {f.split()[2] for f in names if f[0] == ">"}}
        self.other = self._chances(counts, "div")

    @staticmethod
    def _chances(counts: Counter, tag: str) -> tuple[tuple[float, float], tuple[float, float]]:
        """How likely a child of this tag is content, below a parent that is not and one that is."""
        pairs = [[counts[(f"> {up} {tag}", k)] + (0.6 if up == k else 0.4) for k in (0, 1)] for up in (0, 1)]
        return tuple((a / (a + b), b / (a + b)) for a, b in pairs)

    def marginals(self, page: Page) -> list[float]:
        """Each node's probability of content, by messages up and then down the tree."""
        n = len(page.parent)
        below = [self.below.get(tag, self.other) for tag in page.tags]
        own = []
        for features in page.features():
            odds = max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in features)))
            p = 1 / (1 + 2.718281828459045**-odds)
            own.append([1 - p, p])
        sent = [(1.0, 1.0)] * n
        for k in range(n - 1, 0, -1):
            a, b = own[k]
            total = a + b
            a, b = a / total, b / total
            own[k] = [a, b]
            (stay, rise), (fall, keep) = below[k]
            sent[k] = up = (stay * a + rise * b, fall * a + keep * b)
            parent = own[page.parent[k]]
            parent[0] *= up[0]
            parent[1] *= up[1]
            if parent[0] + parent[1] < 1e-200:
                parent[0] *= 1e200
                parent[1] *= 1e200
        out = [own[0][1] / (own[0][0] + own[0][1])] + [0.0] * (n - 1)
        for k in range(1, n):
            p = out[page.parent[k]]
            (stay, rise), (fall, keep) = below[k]
            # what the parent believes without this child's own message
            a, b = (1 - p) / sent[k][0], p / sent[k][1]
            no, yes = own[k][0] * (a * stay + b * fall), own[k][1] * (a * rise + b * keep)
            out[k] = yes / (no + yes)
        return out

    def text(self, html: str | None) -> str:
        page = Page(html or "")
        chance = self.marginals(page) if len(page.tags) > 1 else [1.0]
        return "\n\n".join(text for node, text in page.blocks if chance[node] >= 0.5)


def _count_batches(batches):
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column(0).to_pylist():
            counts.update(count_page(html))
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in counts]), pa.array([k for _, k in counts]), pa.array(list(counts.values()))], ["feature", "label", "n"])


def learn(pages: DataFrame, html: str = "html") -> Model:
    """A model of the pages among ``pages`` that mark their article."""
    rows = pages.select(F.col(html).alias("html")).filter("html is not null")
    share = min(1.0, SAMPLE / max(rows.count(), 1))
    sample = rows.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counted = sample.mapInArrow(_count_batches, "feature string, label long, n long").groupBy("feature", "label").agg(F.sum("n").alias("n"))
    return Model(Counter({(r.feature, r.label): r.n for r in counted.collect()}))


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html)."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        for batch in batches:
            texts = pa.array([shared.value.text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages")
    return extract(pages, learn(pages))
