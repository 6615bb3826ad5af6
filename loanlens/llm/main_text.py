"""Extracts the main text of web pages with a recurrent network that labels every block.

A page is read as its sequence of text blocks. Each block has a vector of its
tag path (tags, class and id words of all elements around it), of its hashed
words and of a few proportions. A bidirectional LSTM reads the sequence from
both ends, so a block is judged by what surrounds it on the whole page: a short
line between paragraphs is a subheading, the same line between links is a menu
entry.

There are no labelled pages. The network is trained on pages that
:func:`make_page` lays out in many ways, with and without telling tags and
names, from the text of a bounded sample of the pages at hand.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.words import add_columns, hash_words

# Pages whose text the training pages are made of, and how many are made.
SAMPLE = 200
# Of each sampled page, so many blocks are used at most.
SAMPLE_BLOCKS = 200
TRAINING_PAGES = 1500
EPOCHS = 8
PATHS, WORDS, UNITS = 128, 32, 16
INPUTS = PATHS + WORDS + 4

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br "
                    # formulas, which stand inside sentences
                    "math mfenced mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext "
                    "mtr munder munderover semantics".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Never shown; "annotation" repeats a formula in another notation.
_SILENT = frozenset("script style template head title annotation".split())
# An element of one of these ends when the next one of its set begins.
_ENDS = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th",
         "option": "option"}
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                      "ol p pre section table ul".split())


# Markup to step over at a "<": comments, whole scripts and styles, tags, declarations, and a tag cut off by the page's end.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |(?:script\b.*?(?:</script[^>]*>|\Z)|style\b.*?(?:</style[^>]*>|\Z))
         |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
         |[!?/][^>]*+>|[a-z/!?][^>]*+\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Block:
    path: int  # the features of all open elements, a bit each
    text: str
    linked: int  # characters inside links


class _Blocks:
    """Cuts a page into blocks: text without an element border other than an inline one."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        # Each open element with the features of its whole path, so that deep pages cost no more than flat ones.
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.silent = 0
        self.in_link = False

    def end_block(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.open[-1][1] if self.open else 0, text, self.linked))
        self.text, self.linked = [], 0

    def pop(self, at: int) -> None:
        gone = [tag for tag, _ in self.open[at:]]
        self.count.subtract(gone)
        self.silent -= sum(tag in _SILENT for tag in gone)
        del self.open[at:]

    def read(self, page: str) -> None:
        at = 0
        for m in _MARKUP.finditer(page):
            if m.start() > at:
                self.say(html.unescape(page[at:m.start()]))
            at = m.end()
            if tag := m["tag"]:
                (self.close if m["end"] else self.enter)(tag.lower(), m["attrs"])
        self.say(html.unescape(page[at:]))
        self.end_block()

    def enter(self, tag: str, attrs: str) -> None:
        if tag in _INLINE:
            if tag == "br":
                self.text.append(" ")
            self.in_link = self.in_link or tag == "a"
            return
        self.end_block()
        self.in_link = False
        if tag == "body" and self.count["head"]:  # it ends a head that was left open
            self.pop(next((i for i, (t, _) in enumerate(self.open) if t == "head"), len(self.open)))
        if tag in _CLOSES_P and self.open and self.open[-1][0] == "p":
            self.pop(len(self.open) - 1)
        elif tag in _ENDS and self.open and self.open[-1][0] in _ENDS[tag].split():
            self.pop(len(self.open) - 1)
        if tag not in _VOID:
            named = " ".join(_NAMES.findall(attrs)).lower() if attrs else ""
            path = self.open[-1][1] if self.open else 0
            for name in (tag, *("." + x for x in re.findall("[a-z]+", named))):
                path |= 1 << crc32(name.encode()) % PATHS
            self.open.append((tag, path))
            self.count[tag] += 1
            self.silent += tag in _SILENT

    def close(self, tag: str, _: str) -> None:
        if tag in _INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        if self.count[tag]:
            self.pop(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def say(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data.strip()) * self.in_link


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; none for null, and none from scripts, styles or the head."""
    reader = _Blocks()
    reader.read(page or "")
    return reader.blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return x
    paths = np.frombuffer(b"".join(b.path.to_bytes(PATHS // 8, "little") for b in blocks), np.uint8).reshape(len(blocks), -1)
    x[:, :PATHS] = np.unpackbits(paths, axis=1, bitorder="little")
    words = hash_words(pa.array([b.text for b in blocks], pa.large_string()))
    owner = words.text_of()
    np.add.at(x, (owner, PATHS + (words.hashes % np.uint64(WORDS)).astype(np.int64)), 1)
    x[:, PATHS:-4] /= np.maximum(words.counts, 1)[:, None]
    size = np.array([len(b.text) for b in blocks])
    x[:, -4] = np.log1p(size) / 5
    x[:, -3] = np.minimum(np.array([b.linked for b in blocks]) / size, 1)
    x[:, -2] = [b.text[-1] in ".!?:…" for b in blocks]
    x[:, -1] = np.minimum(words.counts / 20, 1)
    return x


@dataclass
class Labeller:
    """A bidirectional LSTM with a logistic output for every block."""

    into: list[np.ndarray]  # per direction: inputs -> gates
    back: list[np.ndarray]  # per direction: last output -> gates
    bias: list[np.ndarray]
    out: np.ndarray
    moments: dict[int, list[np.ndarray]] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 0) -> Labeller:
        r = np.random.default_rng(seed)
        start = np.repeat(np.array([0, 1, 0, 0], np.float32), UNITS)  # remember, to begin with
        return cls([r.normal(0, 0.1, (INPUTS, 4 * UNITS)).astype(np.float32) for _ in range(2)],
                   [r.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32) for _ in range(2)],
                   [start.copy() for _ in range(2)], r.normal(0, 0.2, 2 * UNITS + 1).astype(np.float32))

    def _read(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Outputs (steps x pages x units) and what learning needs; x: gate inputs in reading order."""
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        outs, steps = np.empty((*x.shape[:2], UNITS), np.float32), []
        for t, gates in enumerate(x):
            z = gates + h @ self.back[way]
            s = 1 / (1 + np.exp(-z[:, :3 * UNITS]))
            i, f, o = s[:, :UNITS], s[:, UNITS:2 * UNITS], s[:, 2 * UNITS:]
            g = np.tanh(z[:, 3 * UNITS:])
            old, before = c, h
            c = f * old + i * g
            tc = np.tanh(c)
            h = outs[t] = o * tc
            steps.append((i, f, o, g, old, tc, before))
        return outs, steps

    def _both(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, np.ndarray]:
        """Both directions over pages of ``sizes`` blocks; x: all their blocks, one after the other."""
        page = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = [at, sizes[page] - 1 - at]
        outs, kept = np.ones((len(x), 2 * UNITS + 1), np.float32), []
        for way, place in enumerate(places):
            padded = np.zeros((int(sizes.max()), len(sizes), 4 * UNITS), np.float32)
            padded[place, page] = x @ self.into[way] + self.bias[way]
            read, steps = self._read(padded, way)
            outs[:, way * UNITS:(way + 1) * UNITS] = read[place, page]
            kept.append((place, steps))
        return 1 / (1 + np.exp(-outs @ self.out)), outs, kept, page

    def label(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of each block to be main text."""
        p = np.zeros(len(x), np.float32)
        begin = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        for part in np.array_split(order, max(1, len(order) // 128)):  # pages of like length together
            if len(part):
                rows = np.concatenate([np.arange(begin[i], begin[i] + sizes[i]) for i in part])
                p[rows] = self._both(x[rows], sizes[part])[0]
        return p

    def learn(self, x: np.ndarray, sizes: np.ndarray, main: np.ndarray, step: int, rate: float) -> None:
        """One Adam step on a batch of pages."""
        p, outs, kept, page = self._both(x, sizes)
        error = ((p - main) / len(x)).astype(np.float32)
        grads = {"out": outs.T @ error}
        for way, (place, steps) in enumerate(kept):
            up = np.zeros((len(steps), len(sizes), UNITS), np.float32)
            up[place, page] = error[:, None] * self.out[way * UNITS:(way + 1) * UNITS]
            dh = dc = np.zeros((len(sizes), UNITS), np.float32)
            dz = np.empty((len(steps), len(sizes), 4 * UNITS), np.float32)
            back = np.zeros_like(self.back[way])
            for t in range(len(steps) - 1, -1, -1):
                i, f, o, g, old, tc, before = steps[t]
                dh = dh + up[t]
                dc = dc + dh * o * (1 - tc * tc)
                dz[t] = np.concatenate((dc * g * i * (1 - i), dc * old * f * (1 - f), dh * tc * o * (1 - o),
                                        dc * i * (1 - g * g)), axis=1)
                back += before.T @ dz[t]
                dh, dc = dz[t] @ self.back[way].T, dc * f
            mine = dz[place, page]
            grads |= {f"into{way}": x.T @ mine, f"back{way}": back, f"bias{way}": mine.sum(axis=0)}
        weights = {"out": self.out} | {f"{n}{w}": getattr(self, n)[w] for n in ("into", "back", "bias") for w in range(2)}
        for name, g in grads.items():
            m, v = self.moments.setdefault(name, [np.zeros_like(g), np.zeros_like(g)])
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            weights[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


# Names that sites give to the parts of a page.
_MAIN = ["content", "post", "entry content", "article body", "story", "main", "text", "post content", "page content"]
_PARTS = {
    "menu": ["menu", "nav", "navbar", "main menu", "navigation", "breadcrumb", "pagination", "tabs", "skip links"],
    "header": ["header", "site header", "masthead", "top bar", "branding", "logo"],
    "footer": ["footer", "site footer", "copyright", "bottom", "legal"],
    "sidebar": ["sidebar", "side", "widget", "related", "recommended", "popular posts", "tags", "author bio", "share", "social"],
    "notice": ["notice", "cookie banner", "consent", "alert", "gdpr", "newsletter", "subscribe", "popup", "modal", "paywall"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad"],
    "comments": ["comments", "comment list", "comment", "replies", "disqus", "discussion", "respond"],
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "comments": "section"}


def make_page(r: random.Random, texts: list[str]) -> tuple[str, list[bool]]:
    """A page in a random layout, made for training, and for each block whether it is main text."""
    parts: list[str] = []
    main: list[bool] = []

    def say(tag: str, article: bool, most: int | None = None, link: bool = False) -> None:
        text = r.choice(texts)
        words = text.split()
        if most:
            at = r.randrange(len(words))
            text = " ".join(words[at:at + r.randint(1, most)])
        text = html.escape(text)
        parts.append(f"<{tag}><a href='#'>{text}</a></{tag}>" if link else f"<{tag}>{text}</{tag}>")
        main.append(article)

    def chrome(kind: str) -> None:
        name = r.choice(_PARTS.get(kind, [kind])).replace(" ", r.choice(" -_"))
        tag = _TAGS[kind] if kind in _TAGS and r.random() < 0.6 else "div"
        telling = "" if tag != "div" and r.random() < 0.6 else f" {r.choice(['class', 'class', 'id'])}='{name}'"
        parts.append(f"<{tag}{telling}>")
        if kind == "menu" or kind in ("sidebar", "footer") and r.random() < 0.4:
            parts.append("<ul>")
            for _ in range(r.randint(2, 9)):
                say("li", False, 4, link=r.random() < 0.9)
            parts.append("</ul>")
        elif kind == "comments":
            for _ in range(r.randint(1, 5)):
                parts.append(r.choice(["<div class='comment'>", "<div>", "<article class='comment'>"]))
                say(r.choice(["p", "div", "h4"]), False, 4)
                say("p", False, r.choice([8, 30, None]))
                parts.append("</article>" if "article" in parts[-3] else "</div>")
        else:
            for _ in range(r.randint(1, 3)):
                say(r.choice(["p", "div", "h3", "p"]), False, r.choice([6, 15, 40]), link=r.random() < 0.2)
        parts.append(f"</{tag}>")

    def form() -> None:
        parts.append(r.choice(["<form>", "<form class='search'>", "<form id='login'>"]))
        for _ in range(r.randint(1, 3)):
            say(r.choice(["p", "div", "button", "legend"]), False, 6)
        parts.append("</form>")

    def several(kinds: list[str], share: float) -> None:
        for kind in kinds:
            if r.random() < share:
                form() if kind == "form" else chrome(kind)

    parts.append("<html><body>")
    several(r.sample(["header", "menu", "notice", "ad", "form", "sidebar"], 6), 0.45)
    wrap = r.choice(["article", "article", "main", "section", "div", "td"])
    named = f" class='{r.choice(_MAIN).replace(' ', r.choice(' -_'))}'" if wrap in ("div", "td", "section") or r.random() < 0.3 else ""
    parts.append(f"<{wrap}{named}>")
    if r.random() < 0.8:
        own = r.random() < 0.2
        parts.append("<header>" * own)
        say(r.choice(["h1", "h1", "h2"]), True, 12)
        parts.append("</header>" * own)
    for _ in range(r.choice([1, 2, 4, 8, 16])):
        kind = r.random()
        if kind < 0.75:
            say("p" if r.random() < 0.9 else "div", True, r.choice([None, None, None, 4, 12]))
        elif kind < 0.82:
            say(r.choice(["h2", "h3"]), True, 8)
        elif kind < 0.87:
            parts.append("<ul>")
            for _ in range(r.randint(2, 5)):
                say("li", True, r.choice([5, 20]))
            parts.append("</ul>")
        elif kind < 0.92:
            say(r.choice(["blockquote", "pre"]), True, 40)
        else:
            several([r.choice(["ad", "sidebar", "notice", "form"])], 1)
    if r.random() < 0.15:
        chrome("comments")
    parts.append(f"</{wrap}>")
    several(r.sample(["comments", "sidebar", "ad", "form", "menu", "notice"], 6), 0.35)
    several(["footer"], 0.8)
    return "".join(parts), main


def train(texts: list[str], pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 0) -> Labeller:
    """Trains on ``pages`` made pages; ``texts``: paragraphs to make them of."""
    r, order = random.Random(seed), np.random.default_rng(seed)
    texts = [t for t in texts if t.split()] or ["Some text."]
    made = [make_page(r, texts) for _ in range(pages)]
    vectors, mains = [], []
    for page, main in made:
        blocks = read_blocks(page)
        assert len(blocks) == len(main), page
        vectors.append(block_vectors(blocks))
        mains.append(np.array(main, np.float32))
    sizes = np.array([len(m) for m in mains])
    model, step = Labeller.new(seed), 0
    for epoch in range(epochs):
        for part in np.array_split(order.permutation(pages), max(1, pages // 32)):
            step += 1
            model.learn(np.concatenate([vectors[i] for i in part]), sizes[part],
                        np.concatenate([mains[i] for i in part]), step, 0.01 * (1 - epoch / epochs))
    model.moments = {}
    return model


def _text_columns(pages: pa.Array, _: pa.RecordBatch, model: Labeller) -> list[pa.Array]:
    blocks = [read_blocks(page) for page in pages.to_pylist()]
    sizes = np.array([len(b) for b in blocks])
    main = model.label(block_vectors([b for page in blocks for b in page]), sizes) > 0.5
    ends = np.cumsum(sizes)
    return [pa.array(["\n\n".join(b.text for b, keep in zip(page, main[end - len(page):end], strict=True) if keep)
                      for page, end in zip(blocks, ends, strict=True)], pa.string())]


def _block_starts(pages: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
    return [pa.array([[b.text[:1000] for b in read_blocks(page)[:SAMPLE_BLOCKS]] for page in pages.to_pylist()], pa.list_(pa.string()))]


def extract_main_text(pages: DataFrame, page_id: str = "page_id", page_html: str = "html", sample: int = SAMPLE) -> DataFrame:
    """``pages`` plus ``text``: the blocks of main text, with an empty line between them.

    A null or empty page, or one without main text, gives an empty text. Pages
    of any length and depth are read whole. The
    ``sample`` pages that training takes its text from are chosen by a hash of their id.
    """
    # Ids first, so that no task reads whole pages that aren't chosen; the driver gets the starts of their blocks.
    chosen = pages.filter(F.col(page_html).isNotNull()).select(page_id).distinct().orderBy(
        F.xxhash64(page_id), page_id).limit(sample)
    some = add_columns(pages.select(F.col(page_id).alias("id"), F.col(page_html).alias("page")).join(
        F.broadcast(chosen.select(F.col(page_id).alias("id"))), "id"), "page",
        T.StructType([T.StructField("blocks", T.ArrayType(T.StringType()))]), _block_starts)
    model = train([text for row in sorted(some.groupBy("id").agg(F.min("blocks")).collect()) for text in row[1]])
    return add_columns(pages, page_html, T.StructType([T.StructField("text", T.StringType())]),
                       partial(_text_columns, model=model))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text and the number of characters in it."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
