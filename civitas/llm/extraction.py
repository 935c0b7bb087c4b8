"""Main text of web pages, chosen block by block with boosted trees.

A page becomes a tree of its block elements. Boosted regression trees judge each element
from its text and link density, attribute names, depth and siblings. They learn from pages
that mark their parts with elements such as ``article`` or ``footer``. Pages that name no
content are judged by trees that learned from the same pages with all names hidden. Choices are made for the whole tree at once: text is kept where
an element is entered as content, until an element inside is cut as something else. Nothing
below a cut comes back, so an ancestor and a descendant can't contradict each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.text import TAG_REST

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-z][a-z0-9:-]*)" + TAG_REST + r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
BLOCKS = frozenset(
    "html body address article aside blockquote dd div dl dt figure figcaption footer form h1 h2 h3 h4 h5 h6 header li main nav ol p pre section table tbody thead tr td th ul fieldset dialog".split()
)
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
SPACES = frozenset("br hr img input".split())
CONTENT = frozenset("article main".split())
OTHER = frozenset("nav footer aside form header dialog".split())
HINTS = {
    "content": re.compile(r"article|content|main|post|story|entry", re.I),
    "other": re.compile(r"\bad\b|\bads\b|advert|banner|comment|cookie|consent|foot|head|menu|modal|nav|newsletter|notice|popup|promo|relat|share|side|social|sponsor|subscri|widget", re.I),
}


@dataclass
class Element:
    tag: str
    attributes: str
    parent: int
    depth: int
    pieces: list[str] = field(default_factory=list)
    links: int = 0


def parse(page: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's block elements in order, and its stretches of text with their element."""
    elements, blocks, text = [Element("html", "", -1, 0)], [], []
    current, in_link, at = 0, False, 0

    def close_text() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((current, joined))

    page = page or ""
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if in_link:
                elements[current].links += token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag in SPACES:
            text.append(" ")
        elif tag in BLOCKS:
            close_text()
            if token[2]:
                above = current
                while above > 0 and elements[above].tag != tag:
                    above = elements[above].parent
                if above > 0:
                    current = elements[above].parent
            else:
                if tag in ENDS_PARAGRAPH and elements[current].tag == "p":
                    current = elements[current].parent
                elements.append(Element(tag, token[4], current, elements[current].depth + 1))
                current = len(elements) - 1
    text.append(page[at:])
    close_text()
    return elements, blocks


def features(elements: list[Element], blocks: list[tuple[int, str]]) -> np.ndarray:
    """A row for each element; sums run over its subtree."""
    n = len(elements)
    own = np.zeros((n, 5))  # characters, link characters, elements, sentence ends, paragraphs
    for at, text in blocks:
        own[at] += (len(text), 0, 0, text.count(".") + text.count("?"), 0)
    own[:, 1] = [e.links for e in elements]
    own[:, 2] = 1
    own[:, 4] = [e.tag == "p" for e in elements]
    below, children, place = own.copy(), np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        below[elements[i].parent] += below[i]
        children[elements[i].parent] += 1
    seen = np.zeros(n)
    for i in range(1, n):
        place[i] = seen[elements[i].parent]
        seen[elements[i].parent] += 1
    parent = np.array([max(0, e.parent) for e in elements])
    size = np.maximum(1, below[:, 0])
    hinted = {name: np.zeros(n) for name in HINTS}
    for i, e in enumerate(elements):
        for name, pattern in HINTS.items():
            inherited = hinted[name][parent[i]] if i else 0
            hinted[name][i] = max(inherited, bool(pattern.search(e.attributes)) or e.tag in (CONTENT if name == "content" else OTHER))
    return np.column_stack(
        [
            np.log1p(below[:, 0]),
            below[:, 1] / size,
            below[:, 0] / below[:, 2],
            below[:, 3] / size * 100,
            below[:, 4],
            [e.depth for e in elements],
            children[parent],
            place / np.maximum(1, children[parent]),
            below[:, 0] / size[parent],
            below[:, 0] / size[0],
            hinted["content"],
            hinted["other"],
        ]
    )


def marked_parts(elements: list[Element]) -> np.ndarray:
    """1 for content and 0 for other parts by the page's own marks, -1 where it has none."""
    marks = np.full(len(elements), -1)
    for i, e in enumerate(elements):
        above = marks[e.parent] if i else -1
        if e.tag in OTHER or HINTS["other"].search(e.attributes):
            marks[i] = 0
        elif e.tag in CONTENT and above != 0:
            marks[i] = 1
        else:
            marks[i] = above
    return marks


@dataclass
class BoostedTrees:
    """Trees of equal depth: a feature and a threshold for each inner node, a value for each leaf."""

    depth: int
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for split, threshold, leaves in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), split[node]] > threshold[node])
            total += leaves[node - (2**self.depth - 1)]
        return total

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Gradient boosting with logistic loss; thresholds are tried at quantiles."""
        if len(y) == 0 or y.min() == y.max():
            return cls(depth, 1.0)
        made = cls(depth, float(np.log(y.mean() / (1 - y.mean()))))
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))) for column in x.T]
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-made.log_odds(x)))
            gradient, curvature, node = y - p, p * (1 - p), np.zeros(len(y), int)
            split, threshold = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
            for inner in range(2**depth - 1):
                rows = np.flatnonzero(node == inner)
                best = 1e-6
                for f, values in enumerate(cuts):
                    for cut in values:
                        right = x[rows, f] > cut
                        g, h = gradient[rows], curvature[rows]
                        gr, hr, gl, hl = g[right].sum(), h[right].sum(), g[~right].sum(), h[~right].sum()
                        gain = gr**2 / (hr + 1) + gl**2 / (hl + 1) - g.sum() ** 2 / (h.sum() + 1)
                        if gain > best:
                            best, split[inner], threshold[inner] = gain, f, cut
                node[rows] = 2 * inner + 1 + (x[rows, split[inner]] > threshold[inner])
            leaf = node - (2**depth - 1)
            sums = [np.bincount(leaf, v, 2**depth) for v in (gradient, curvature)]
            made.trees.append((split, threshold, rate * sums[0] / (sums[1] + 1)))
        return made


@dataclass
class ContentModel:
    """Trees for pages that name their content, and trees that know the structure alone."""

    named: BoostedTrees
    structural: BoostedTrees

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> ContentModel:
        return cls(BoostedTrees.fit(x, y), BoostedTrees.fit(x[:, : -len(HINTS)], y))

    def log_odds(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each element of each page (``features``), whether it is content."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        names_content = [bool(x[:, -len(HINTS)].any()) for x in pages]
        for named, trees in ((True, self.named), (False, self.structural)):
            places = [i for i, found in enumerate(names_content) if found == named]
            if places:
                x = np.concatenate([pages[i] for i in places])
                odds = trees.log_odds(x if named else x[:, : -len(HINTS)])
                for i, part in zip(places, np.split(odds, np.cumsum([len(pages[i]) for i in places])[:-1])):
                    out[i] = part
        return out


def decode(elements: list[Element], blocks: list[tuple[int, str]], log_odds: np.ndarray) -> str:
    """The kept blocks' text, joined by empty lines; see the module's description."""
    n = len(elements)
    gain = np.zeros(n)
    for at, text in blocks:
        gain[at] += len(text) * log_odds[at]
    inside, outside = gain.copy(), np.zeros(n)
    for i in range(n - 1, 0, -1):
        inside[elements[i].parent] += max(0.0, inside[i])
        outside[elements[i].parent] += max(outside[i], inside[i])
    state = ["in" if inside[0] > outside[0] else "out"] + [""] * (n - 1)
    for i in range(1, n):
        above = state[elements[i].parent]
        if above == "in":
            state[i] = "in" if inside[i] > 0 else "cut"
        else:
            state[i] = "cut" if above == "cut" else "in" if inside[i] > outside[i] else "out"
    return "\n\n".join(text for at, text in blocks if state[at] == "in")


def fit_content_model(pages: DataFrame, most: int = 500) -> ContentModel:
    """Fit on the marked parts of about ``most`` pages (``page_id``, ``html``), chosen by hash.

    Without any marked page, all text counts as content.
    """
    slots = 1_000_000
    share = int(slots * min(1.0, most / max(1, pages.count())))
    chosen = pages.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(slots)) < share)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["html"]:
                elements, blocks = parse(page)
                marks = marked_parts(elements)
                if (marks == 1).any():
                    known = sorted({at for at, _ in blocks if marks[at] >= 0})
                    yield pd.DataFrame({"x": list(features(elements, blocks)[known]), "y": marks[known]})

    found = chosen.select("html").mapInPandas(rows, "x array<double>, y int").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), -1 if len(found) else len(HINTS))
    return ContentModel.fit(x, found["y"].to_numpy(float))


def main_text(spark: SparkSession, model: ContentModel):
    """A column function from pages to their main text; null and empty pages have none."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(pages), 500):
            parsed = [parse(page) for page in pages.iloc[start : start + 500]]
            log_odds = shared.value.log_odds([features(*page) for page in parsed])
            out += [decode(*page, odds) for page, odds in zip(parsed, log_odds)]
        return pd.Series(out, dtype=object)

    return extract


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text(spark, fit_content_model(pages))(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
