"""Main text of web pages, chosen by a recurrent labeller of blocks.

A page is a sequence of text blocks. A bidirectional LSTM reads, for each block, the tags and
class names above it and vectors of its hashed words, and labels it as article or not; both
directions together see the whole page. It learns from layouts composed of the text of a few
sampled pages, where the place of every block is known.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .samples import free_name

#: Pages whose text the training layouts are made of, and layouts made.
SAMPLE, LAYOUTS = 200, 3000
NAMES, WORDS, HIDDEN = 256, 16, 16
#: Inputs for tags, for class names, and for the last of either.
PATH = 3 * NAMES
#: Other inputs: length, links, end of a sentence, both shares, whether its container is the fullest, and a constant.
EXTRA = 7
PASSES = 12

_OPEN = re.compile(r"<(?=[a-zA-Z/!?])")
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*+)")
#: What follows the name of a tag, up to its end. A quote opens a value only after an equals sign.
_REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+>")
_NAMES = re.compile(r"(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))", re.I)
_PART = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
#: Elements whose content is no text.
SILENT = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object", "select", "math", "canvas", "video", "audio"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block; all others begin and end one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em", "embed", "font", "i", "img", "input", "ins",
          "kbd", "label", "link", "mark", "meta", "meter", "output", "picture", "progress", "q", "rb", "rp", "rt", "ruby", "s", "samp", "small",
          "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that make up a text.
PIECES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "td", "th", "blockquote", "pre"}
#: Elements that an opening tag ends when one of them is the innermost.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}


@dataclass
class Block:
    path: tuple[str, ...]  # tags and class names above the text and of its element
    text: str
    linked: float  # share of the text inside links
    shares: tuple[float, float] = (0.0, 0.0)  # text in its container, of that in the page and of that in the fullest container


@lru_cache(100_000)
def bucket(name: str) -> int:
    """Place of a tag or class name among the labeller's inputs; made-up class names never share one with a tag."""
    return zlib.crc32(name.encode()) % NAMES + NAMES * name.startswith(".")


def below(above: tuple[str, ...], own: list[str]) -> tuple[str, ...]:
    """Path of an element with names ``own``: one name for every input that any name sets, and its last name at the end."""
    names = {bucket(n): n for n in (*above, *own)}
    del names[bucket(own[-1])]
    return *names.values(), own[-1]


class Element:
    """An open element, and the characters of text inside it."""

    __slots__ = ("name", "path", "above", "size")

    def __init__(self, name: str, path: tuple[str, ...], above: Element | None):
        self.name, self.path, self.above, self.size = name, path, above, 0

    def container(self) -> Element:
        """The innermost element that is more than a piece of text, a list or a table."""
        at = self
        while at.name in PIECES:
            at = at.above
        return at


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order: references decoded, white space turned into single spaces.

    Every character is looked at a fixed number of times. A tag or comment that never ends takes the
    rest of the page with it, as in a browser.
    """
    found: list[tuple[str, float, Element]] = []
    root = Element("", (), None)
    stack, opened = [root], Counter()
    text: list[str] = []
    links = in_links = 0

    def end_block() -> None:
        nonlocal in_links
        whole = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if whole:
            found.append((whole, min(1.0, in_links / len(whole)), stack[-1]))
            stack[-1].size += len(whole)
        text.clear()
        in_links = 0

    def close() -> None:
        done = stack.pop()
        opened[done.name] -= 1
        stack[-1].size += done.size

    at, end = 0, len(page)
    while at < end:
        start = _OPEN.search(page, at)
        upto = start.start() if start else end
        if upto > at:
            text.append(page[at:upto])
            in_links += (upto - at) * (links > 0)
        if not start:
            break
        named = _NAME.match(page, upto + 1)
        if not named:  # a comment, a declaration, or an end without a name
            comment = page.startswith("<!--", upto)
            last = page.find("-->" if comment else ">", upto + (2 if comment else 1))
            at = end if last < 0 else last + (3 if comment else 1)
            continue
        name, closing = named[1].lower(), page[upto + 1] == "/"
        rest = _REST.match(page, named.end())
        if not rest:
            break
        at = rest.end()
        if name == "a":
            links = 0 if closing else 1
        if name in SILENT and not closing:
            last = re.compile(rf"</{re.escape(name)}(?![^\s/>])", re.I).search(page, at)
            last = page.find(">", last.end()) if last else -1
            at = end if last < 0 else last + 1
            continue
        if name in INLINE or name in SILENT:
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            while opened[name] and stack[-1].name != name:
                close()
            if opened[name]:
                close()
        elif name not in VOID:
            while stack[-1].name in ENDED_BY.get(name, ()):
                close()
            names = [p for m in _NAMES.findall(rest[0]) for p in _PART.findall("".join(m).lower())] if len(rest[0]) > 1 else []
            stack.append(Element(name, below(stack[-1].path, [name, *("." + n for n in names)]), stack[-1]))
            opened[name] += 1
    end_block()
    while len(stack) > 1:
        close()
    containers = [e.container() for _, _, e in found]
    fullest = max((c.size for c in containers), default=0)
    return [Block(e.path, whole, linked, (c.size / root.size, c.size / fullest)) for (whole, linked, e), c in zip(found, containers)]


class Features:
    """Inputs of the labeller for a sequence of blocks."""

    def __init__(self):
        self.words = np.random.default_rng(1).normal(size=(4096, WORDS)).astype(np.float32)
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 20_000:
                self.paths.clear()
            own = np.zeros(PATH, np.float32)
            own[[bucket(p) for p in path]] = 1
            own[2 * NAMES + (bucket(path[-1]) % NAMES if path else 0)] = 1
            self.paths[path] = own
        return self.paths[path]

    def of(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), PATH + WORDS + EXTRA), np.float32)
        for i, b in enumerate(blocks):
            data = b.text.lower().encode("utf-8", "replace").split()
            at = np.fromiter(map(zlib.crc32, data), np.int64, len(data)) % 4096
            out[i, :PATH] = self.path(b.path)
            out[i, PATH:-EXTRA] = self.words[at].mean(0) / 4 if len(at) else 0
            out[i, -EXTRA:] = np.log1p(len(data)) / 5, b.linked, b.text[-1] in ".!?", *b.shares, b.shares[1] > 0.999, 1
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM with one output for each block."""

    def __init__(self, inputs: int = PATH + WORDS + EXTRA):
        r = np.random.default_rng(2)
        self.p = {}
        for d in "fb":
            self.p[d + "x"] = r.normal(size=(inputs, 4 * HIDDEN)) / 12
            self.p[d + "h"] = r.normal(size=(HIDDEN, 4 * HIDDEN)) / 4
        self.p["o"] = r.normal(size=2 * HIDDEN + 1) / 4

    def run(self, x: np.ndarray, d: str, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over ``x`` (step, page, input); padded steps keep the state."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        drive = x @ self.p[d + "x"]
        out, kept = np.zeros((*x.shape[:2], HIDDEN)), [None] * len(x)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = drive[t] + h @ self.p[d + "h"]
            gates, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            m = mask[t][:, None]
            new = f * c + i * g
            kept[t] = (h, c, i, f, o, g, new)
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            out[t] = h
        return out, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self.run(x, "f", mask)[0], self.run(x, "b", mask)[0]], 2)
        return _sigmoid(both @ self.p["o"][:-1] + self.p["o"][-1])

    def gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        states = {d: self.run(x, d, mask) for d in "fb"}
        both = np.concatenate([states["f"][0], states["b"][0]], 2)
        error = (_sigmoid(both @ self.p["o"][:-1] + self.p["o"][-1]) - y) * mask / mask.sum()
        grads = {"o": np.append(np.einsum("tb,tbh->h", error, both), error.sum())}
        for k, d in enumerate("fb"):
            own = self.p["o"][k * HIDDEN:(k + 1) * HIDDEN]
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN))
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            recur = np.zeros_like(self.p[d + "h"])
            for t in range(len(x) - 1, -1, -1) if d == "f" else range(len(x)):
                h, c, i, f, o, g, new = states[d][1][t]
                m = mask[t][:, None]
                dh = dh + error[t][:, None] * own
                tanh = np.tanh(new)
                dnew = m * (dc + dh * o * (1 - tanh**2))
                dz[t] = m * np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * tanh * o * (1 - o),
                                            dnew * i * (1 - g**2)], 1)
                recur += h.T @ dz[t]
                dh = np.where(m, dz[t] @ self.p[d + "h"].T, dh)
                dc = np.where(m, dnew * f, dc)
            grads[d + "x"] = np.einsum("tbi,tbh->ih", x, dz, optimize=True)
            grads[d + "h"] = recur
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Adam on batches of pages of similar length."""
        pages = sorted(pages, key=lambda p: len(p[1]))
        groups = [padded([p[0] for p in pages[i:i + 40]]) + (padded([p[1][:, None] for p in pages[i:i + 40]])[0][:, :, 0],)
                  for i in range(0, len(pages), 40)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        order, step = np.random.default_rng(3), 0
        for turn in range(PASSES):
            rate = 0.02 * (1 - 0.9 * turn / PASSES)
            for g in order.permutation(len(groups)):
                step += 1
                for k, d in self.gradient(*groups[g]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * d
                    square[k] = 0.99 * square[k] + 0.01 * d * d
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, (step, page, value), and which steps each has."""
    longest = max(map(len, pages))
    out, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), bool)
    for i, p in enumerate(pages):
        out[:len(p), i], mask[:len(p), i] = p, True
    return out, mask


#: Places that hold an article, and places that hold something else, in or beside it.
ARTICLE_PLACES = ("article", "main", "div.content", "div.post", "div.article-body", "div.entry-content", "section.story",
                  "div.main-content", "main.page article", "div.text", "div.wrapper article.post", "div", "section")
OTHER_PLACES = ("nav", "header", "footer", "aside", "form", "div.menu", "ul.nav", "div.navigation", "div.header", "div.site-header",
                "div.footer", "div.sidebar", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.promo",
                "div.sponsored", "div.cookie-notice", "div.cookie-banner", "div.notice", "div.consent", "div.alert", "div.comments",
                "section.comments", "div.comment", "ol.comment-list", "div.share", "div.social", "div.related", "div.newsletter",
                "div.subscribe", "div.popup", "div.breadcrumb", "div.widget", "div.copyright", "form.search", "div.login", "dialog")


#: Share of layouts whose class names say nothing, and of these, of elements whose tags say nothing either.
UNNAMED, PLAIN = 0.5, 0.5
TELLING_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "article", "main"}


def layout(texts: list[str], r: random.Random) -> tuple[str, list[int]]:
    """A page made of given texts, with 1 for each block that belongs to its article.

    In many layouts class names are made up anew for the page, so that the labeller also has to go
    by where a block stands, how long and linked it is, and how much of the page is around it.
    """
    page: list[str] = []
    labels: list[int] = []
    invented = {} if r.random() < UNNAMED else None

    def opened(spec: str) -> list[str]:
        """Opening tags of nested elements; returns their names."""
        names = []
        for element in spec.split():
            tag, _, own = element.partition(".")
            if invented is not None:
                if tag in TELLING_TAGS and r.random() < PLAIN:
                    tag, own = "div", own or tag
                own = own and invented.setdefault(own, "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 9))))
            page.append(f'<{tag} class="{own}">' if own else f"<{tag}>")
            names.append(tag)
        return names

    def closed(names: list[str]) -> None:
        page.extend(f"</{n}>" for n in reversed(names))

    def block(spec: str, text: str, label: int, linked: bool = False) -> None:
        names = opened(spec)
        text = html.escape(text)
        page.append(f"<a href='/'>{text}</a>" if linked else text)
        if not names:
            page.append("<hr>")
        closed(names)
        labels.append(label)

    def other() -> None:
        names = opened(r.choice(OTHER_PLACES[:5] if r.random() < 0.3 else OTHER_PLACES))
        as_links = r.random() < 0.5
        for _ in range(r.randint(1, 7)):
            words = r.choice(texts).split()
            inner = r.choice(["ul li", "li", "", "p", "div"] if as_links else ["", "p", "p", "h1", "h3", "div", "div p"])
            block(inner, " ".join(words[:r.randint(1, 4) if as_links else r.choice([6, 15, 40])]), 0, as_links)
        closed(names)

    if r.random() < 0.05:  # text without a layout
        spec = r.choice(["", "p", "html body", "html body p"])
        for _ in range(r.randint(1, 4)):
            block(spec if spec in ("", "p") else "p", r.choice(texts), 1)
        return "".join(page), labels
    outside = opened(r.choice(["html body", "html body", "html body div", "html body div.page"]))
    for _ in range(r.randint(0, 4)):
        other()
    inside = opened(r.choice(ARTICLE_PLACES))
    for k in range(r.randint(1, 14)):
        if k and r.random() < 0.06:
            other()
        tag = r.choice(("h1", "h1", "h2", "p")) if not k else r.choice(("p",) * 12 + ("h2", "h3", "blockquote", "pre", "li", "td"))
        words = max(r.choices(texts, k=r.choice((1, 3, 5))), key=len).split()  # menus and the like also gave texts
        block({"li": "ul li", "td": "table tr td"}.get(tag, tag), " ".join(words[:12] if tag[0] == "h" else words), 1)
    late = r.randint(0, 4)
    for _ in range(within := r.randint(0, late)):
        if r.random() < 0.3:
            other()
    closed(inside)
    for _ in range(late - within):
        other()
    closed(outside)
    return "".join(page), labels


def fit_labeller(pages: DataFrame, key: str = "page_id", page: str = "html") -> Labeller:
    """A labeller fitted on layouts made of the text of at most ``SAMPLE`` pages."""
    drawn = pages.select(F.xxhash64(key, page).alias("draw"), F.col(page).alias("page")).where("page IS NOT NULL")
    return fit_on([b.text for r in drawn.orderBy("draw").limit(SAMPLE).toLocalIterator() for b in page_blocks(r.page)])


def fit_on(texts: list[str]) -> Labeller:
    """A labeller fitted on layouts made of ``texts``."""
    r, features, made = random.Random(4), Features(), []
    for _ in range(LAYOUTS):
        page, labels = layout(texts or ["text"], r)
        made.append((features.of(page_blocks(page)), np.array(labels, float)))
    model = Labeller()
    model.fit(made)
    return model


def article_texts(pages: list[str | None], model: Labeller, features: Features) -> list[str]:
    """The article of each page: its blocks joined by an empty line, or an empty text."""
    blocks = [page_blocks(p) if p else [] for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        # padded steps of one group stay under a bound
        count = max(1, min(len(order), 256, 20_000 // len(blocks[order[-1]])))
        group, order = order[-count:], order[:-count]
        x, mask = padded([features.of(blocks[i]) for i in group])
        scores = model.scores(x, mask)
        for k, i in enumerate(group):
            out[i] = "\n\n".join(b.text for b, s in zip(blocks[i], scores[:, k]) if s >= 0.5)
    return out


def extract_text(pages: DataFrame, model: Labeller, page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article, and ``n_chars`` in place of ``page``.

    A NULL or empty page, and one without article, gives an empty text. Repeated rows stay;
    input columns named ``text`` or ``n_chars`` are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = pages.drop("text", "n_chars", page)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = article_texts(batch.column(batch.num_columns - 1).to_pylist(), shared.value, features)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*batch.schema.names[:-1], "text", "n_chars"])

    source = pages.select(*[pages[c] for c in kept.columns], pages[page].alias(free_name(kept, "_page")))
    return source.mapInArrow(run, kept.schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page. Columns: ``page_id``, ``url``, ``text``, ``n_chars``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fit_labeller(pages))
