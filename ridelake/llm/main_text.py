"""Main text of web pages: a linear-chain conditional random field over a page's leaf blocks.

A block is text between two block tags. Its features are the tags and class names around it and what the
text looks like; the field also weighs how main text and the rest follow each other. It is trained on
labelled pages (a set that this module writes, or the caller's) and decoded by Viterbi.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ship_package

BLOCK_TAGS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 header footer nav aside ul ol li dl dt dd table
    thead tbody tr td th caption blockquote pre figure figcaption form fieldset address details summary hr dialog title""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content isn't text of the page.
UNREAD_TAGS = frozenset("script style noscript template svg head title textarea select button iframe object".split())
#: What a page's head may hold. Its end tag is optional: any other element ends it.
HEAD_TAGS = frozenset("title base link meta script style noscript template".split())
TRAINING_PAGES, EPOCHS = 300, 6


class _Blocks(HTMLParser):
    """Collects a page's blocks as (text, features)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # How many open elements have each tag and each feature; those of none are left out.
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.blocks: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            size = min(6, int(math.log2(len(text) + 1) / 2))
            looks = (f"size {size}", f"links {round(4 * min(1, self.linked / len(text)))}", f"ends {text[-1] if text[-1] in '.!?:' else 'open'}")
            self.blocks.append((text, (*sorted(self.around), *looks)))
        self.parts, self.linked = [], 0

    def end_element(self) -> str:
        """Close the innermost open element and return its tag."""
        tag, features = self.open.pop()
        for counts, keys in ((self.tags, (tag,)), (self.around, features)):
            for key in keys:
                counts[key] -= 1
                if not counts[key]:
                    del counts[key]
        return tag

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.end_element()
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.end_element()
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")) if attrs else ""
            features = (f"in {tag}", *{f"named {w}" for w in re.findall("[a-z]+", names.lower())})
            self.open.append((tag, features))
            self.tags[tag] += 1
            for f in features:
                self.around[f] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in self.tags:
            while self.end_element() != tag:
                pass

    def handle_data(self, data):
        if UNREAD_TAGS.isdisjoint(self.tags):
            self.parts.append(data)
            if "a" in self.tags:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[str, tuple[str, ...]]]:
    """A page's leaf blocks in order, each with its features."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


class BlockField:
    """A two-label chain: 1 is main text, 0 the rest."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))
        self.start = np.zeros(2)

    def _energies(self, features: list[tuple[str, ...]]) -> np.ndarray:
        get = self.weights.get
        return np.array([[0.0, sum(get(f, 0.0) for f in fs)] for fs in features])

    def fit(self, pages: list[tuple[list[tuple[str, ...]], list[int]]], rate: float = 0.3, seed: int = 1) -> "BlockField":
        """Raise the likelihood of the labels by stochastic gradient steps over forward and backward sums."""
        order = random.Random(seed)
        for epoch in range(EPOCHS):
            order.shuffle(pages)
            for features, labels in pages:
                own, n = self._energies(features), len(labels)
                forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
                forward[0] = self.start + own[0]
                for i in range(1, n):
                    forward[i] = own[i] + np.logaddexp.reduce(forward[i - 1][:, None] + self.steps, axis=0)
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp.reduce(self.steps + own[i + 1] + backward[i + 1], axis=1)
                total, step = np.logaddexp.reduce(forward[-1]), rate / (1 + epoch)
                likely = np.exp(forward + backward - total)
                for i, label in enumerate(labels):
                    for f in features[i]:
                        self.weights[f] = self.weights.get(f, 0.0) * 0.9995 + step * (label - likely[i, 1])
                    if i:
                        pair = np.exp(forward[i - 1][:, None] + self.steps + own[i] + backward[i] - total)
                        pair[labels[i - 1], label] -= 1
                        self.steps -= step * pair
                self.start += step * (np.eye(2)[labels[0]] - likely[0])
        return self

    def decode(self, features: list[tuple[str, ...]]) -> list[int]:
        """The likeliest labels of a whole page (Viterbi)."""
        if not features:
            return []
        (a, b), (c, d) = self.steps.tolist()
        own = self._energies(features)[:, 1].tolist()
        rest, main, back = float(self.start[0]), float(self.start[1]) + own[0], []
        for e in own[1:]:
            back.append((int(main + c > rest + a), int(main + d > rest + b)))
            rest, main = max(rest + a, main + c), max(rest + b, main + d) + e
        labels = [int(main > rest)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def training_pages(count: int = TRAINING_PAGES, seed: int = 5) -> list[tuple[str, list[int]]]:
    """Made-up pages in the layouts that sites use, with the label of each block."""
    draw = random.Random(seed)
    words = lambda a, b: " ".join("".join(draw.choices("aeiounrstl", k=draw.randint(2, 9))) for _ in range(draw.randint(a, b)))
    item = lambda: f'<li><a href="/{words(1, 1)}">{words(1, 3)}</a></li>'

    def around(kind: str) -> tuple[str, int]:
        """A part that isn't main text, in a semantic tag or a named div, and how many blocks it has."""
        if kind in ("nav", "menu", "breadcrumb"):
            n = draw.randint(1, 7)
            inside = "<ul>" + "".join(item() for _ in range(n)) + "</ul>"
        elif kind in ("comments", "comment", "replies"):
            n = draw.randint(1, 6)
            inside = "".join(f'<div class="comment"><p>{words(4, 60)}.</p></div>' for _ in range(n))
        elif kind == "form":
            n, inside = 1, f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>"
        else:
            n = draw.randint(1, 3)
            inside = "".join(f"<p>{'&copy; ' if kind == 'footer' else ''}{words(2, 40)}{draw.choice(['.', ''])}</p>" for _ in range(n))
            if n == 1 and draw.random() < 0.6:
                inside = inside.replace("<p>", "").replace("</p>", "")
        tag = kind if kind in ("nav", "footer", "header", "aside", "form") and draw.random() < 0.7 else "div"
        name = f' {draw.choice(["class", "id"])}="{kind}"' if tag == "div" or draw.random() < 0.3 else ""
        return f"<{tag}{name}>{inside}</{tag}>", n

    before = ["nav", "menu", "breadcrumb", "header", "ad", "ads", "advert", "banner", "notice", "cookie", "promo", "form", "sidebar"]
    inner = ["ad", "advert", "promo", "share", "related", "newsletter", "notice", "aside", "form"]
    after = ["comments", "comment", "replies", "related", "sidebar", "aside", "ad", "share", "newsletter", "footer"]
    pages = []
    for _ in range(count):
        html, labels = "<html><head><title>" + words(2, 6) + "</title></head><body>", []
        for kind in draw.sample(before, draw.randint(1, 5)):
            part, n = around(kind)
            html, labels = html + part, labels + [0] * n
        tag, name = draw.choice([("article", ""), ("article", ""), ("article", ' class="post"'), ("main", ""), ("div", ' class="content"'), ("div", ' id="article"'), ("div", ' class="entry text"')])
        html += f"<{tag}{name}>" + (f"<h1>{words(1, 9)}</h1>" if (head := draw.random() < 0.85) else "")
        labels += [1] * head
        for _ in range(draw.randint(1, 14)):
            block = draw.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre"])
            text = words(1, 8) if block in ("h2", "li") or draw.random() < 0.2 else words(8, 120)
            html, labels = html + f"<{block}>{text}{draw.choice(['.', '.', '!', '', '&amp;'])}</{block}>", labels + [1]
            if draw.random() < 0.08:
                part, n = around(draw.choice(inner))
                html, labels = html + part, labels + [0] * n
        html += f"</{tag}>"
        for kind in draw.sample(after, draw.randint(1, 4)):
            part, n = around(kind)
            html, labels = html + part, labels + [0] * n
        pages.append((html + "</body></html>", labels))
    return pages


def learn_blocks(pages: list[tuple[str, list[int]]]) -> BlockField:
    """Train on pages with one label a block."""
    rows = [([f for _, f in page_blocks(html)], labels) for html, labels in pages]
    if any(len(f) != len(labels) for f, labels in rows):
        raise ValueError("a page has another number of blocks than labels")
    return BlockField().fit([r for r in rows if r[1]])


def extract_main_text(pages: DataFrame, field: BlockField | None = None, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of every whole page: its main blocks, one a line, in page order.

    Character references are decoded and white space inside a block becomes one space. Pages that are null, empty or without
    main text get ''. A column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(field or learn_blocks(training_pages()))

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for page in column:
            blocks = page_blocks(page.as_py())
            texts.append("\n".join(t for (t, _), main in zip(blocks, shared.value.decode([f for _, f in blocks])) if main))
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(F.col(html)))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` of ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
