"""The main text of web pages, found by a recurrent block labeller.

A page is a sequence of text blocks, the leaves of its tag tree.  Each block is
described by its tag path and its words, both hashed to short vectors.  A
bidirectional LSTM reads the sequence from both sides, so that it labels a block in
the context of the whole page.  It is trained on pages of the same table: tags and
class names which say what they hold give the labels, and blocks without such hints
have none.  It also reads each
training page with those names hidden, so that it learns to tell main text by words, length and neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the labeller is trained on, at most, and how many pages and padded
#: blocks it reads at once then.  A page with more blocks is read by itself.
TRAINING_PAGES = 400
STEP_PAGES, STEP_BLOCKS = 32, 6400
LEAST_STEPS = 200
HIDDEN = 16
PATH_BITS, WORD_BITS = 64, 32
BATCH = 64

#: Elements that have no end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is no text of the page.
SILENT = set("head script style template noscript svg iframe object".split())
#: Elements that may stand in a head; any other one ends it.
HEAD = set("head title meta link base script style template noscript".split())
#: Elements of a page's text, which end a drawing that was never closed.
TEXT = set("article aside div footer form h1 h2 h3 h4 h5 h6 header li main nav ol p section table ul".split())
#: Elements inside a line of text; all others start a new block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Tags and class names that tell main text, and those that tell something else.
MAIN = set("article main content post entry story".split())
OTHER = set(
    "nav footer aside form button select menu header ad ads advert advertisement banner sidebar "
    "comment comments cookie notice promo related share social breadcrumb copyright".split()
)


class Blocks(HTMLParser):
    """The text blocks of a page, each with the names on its tag path."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, list[str]]] = []
        self.found: list[tuple[str, list[str]]] = []
        self.text: list[str] = []
        self.silent = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, [name for _, names in self.path for name in names]))
        self.text = []

    def pop(self, tag: str) -> None:
        while self.path:
            last, _ = self.path.pop()
            self.silent -= last in SILENT
            if last == tag:
                break

    def end_silence(self, tag: str) -> None:
        """Close elements without text that ``tag`` can't be a part of."""
        names = [t for t, _ in self.path]
        if "head" in names and tag not in HEAD and not set(names) & (SILENT - {"head"}):
            self.pop("head")
        elif "svg" in names and "foreignobject" not in names and tag in TEXT:
            self.pop("svg")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            self.end_silence(tag)
        if tag not in INLINE:
            self.flush()
            if any(t == "p" for t, _ in self.path):
                self.pop("p")  # a paragraph ends where the next block starts
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.path.append((tag, [tag, *re.findall(r"[a-z]+", said.lower())]))
            self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(t == tag for t, _ in self.path):
            self.pop(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


def blocks(html: str | None) -> list[tuple[str, list[str]]]:
    return Blocks(html).found if html else []


def hint(names: list[str]) -> float:
    """1 for main text, 0 for anything else, NaN if no name on the path tells."""
    if any(n in OTHER for n in names):
        return 0.0
    return 1.0 if any(n in MAIN for n in names) else np.nan


def vector(text: str, names: list[str]) -> np.ndarray:
    """Hashed tag path, hashed words and length of a block."""
    path = np.bincount([crc32(n.encode()) % PATH_BITS for n in names], minlength=PATH_BITS)
    hashed = [crc32(w) % WORD_BITS for w in text.encode().split()]
    words = np.bincount(hashed, minlength=WORD_BITS) / len(hashed)
    return np.concatenate([np.minimum(path, 1), words, [np.log1p(len(text)) / 8]]).astype("f4")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """An LSTM that reads padded sequences from their first block to their last."""

    def __init__(self, inputs: int, rng: np.random.Generator):
        scale = 1 / np.sqrt(inputs + HIDDEN)
        self.weights = {
            "x": rng.normal(0, scale, (inputs, 4 * HIDDEN)).astype("f4"),
            "h": rng.normal(0, scale, (HIDDEN, 4 * HIDDEN)).astype("f4"),
            "b": np.repeat([0, 1, 0, 0], HIDDEN).astype("f4"),  # remember at first
        }

    def read(self, x: np.ndarray) -> np.ndarray:
        """States (pages, blocks, HIDDEN) for inputs (pages, blocks, inputs)."""
        w, (pages, steps, _) = self.weights, x.shape
        given = x @ w["x"] + w["b"]
        h = c = np.zeros((pages, HIDDEN), dtype="f4")
        self.kept, states = [], np.zeros((pages, steps, HIDDEN), dtype="f4")
        for t in range(steps):
            gates = given[:, t] + h @ w["h"]
            i, f, o = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            self.kept.append((*before, i, f, o, g, c))
            states[:, t] = h
        return states

    def learn(self, x: np.ndarray, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients for the errors of the states that :meth:`read` gave last."""
        w = self.weights
        dgates = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype="f4")
        dwh, dh, dc = np.zeros_like(w["h"]), 0, 0
        for t in range(x.shape[1] - 1, -1, -1):
            h0, c0, i, f, o, g, c = self.kept[t]
            dh = dh + errors[:, t]
            dc = dc + dh * o * (1 - np.tanh(c) ** 2)
            parts = (dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * np.tanh(c) * o * (1 - o), dc * i * (1 - g**2))
            dgates[:, t] = np.concatenate(parts, axis=1)
            dwh += h0.T @ dgates[:, t]
            dh, dc = dgates[:, t] @ w["h"].T, dc * f
        return {"x": np.einsum("pti,ptg->ig", x, dgates), "h": dwh, "b": dgates.sum((0, 1))}


class Labeller:
    """A bidirectional LSTM that tells for each block if it is main text."""

    def __init__(self) -> None:
        rng = np.random.default_rng(7)
        inputs = PATH_BITS + WORD_BITS + 1
        self.ways = [Direction(inputs, rng), Direction(inputs, rng)]
        self.out = {"w": rng.normal(0, 0.1, 2 * HIDDEN).astype("f4"), "b": np.zeros(1, dtype="f4")}

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs in one array, and for each place where its mirrored block stands."""
        steps = max(map(len, pages))
        x = np.zeros((len(pages), steps, pages[0].shape[1]), dtype="f4")
        mirror = np.tile(np.arange(steps), (len(pages), 1))
        for i, page in enumerate(pages):
            x[i, : len(page)] = page
            mirror[i, : len(page)] = np.arange(len(page))[::-1]
        return x, mirror[:, :, None]

    def scores(self, x: np.ndarray, mirror: np.ndarray) -> np.ndarray:
        back = self.ways[1].read(np.take_along_axis(x, mirror, 1))
        self.states = np.concatenate([self.ways[0].read(x), np.take_along_axis(back, mirror, 1)], axis=2)
        return sigmoid(self.states @ self.out["w"] + self.out["b"])

    @staticmethod
    def steps(order: np.ndarray, pages: list[np.ndarray]) -> Iterator[list[int]]:
        """The pages in this order, in portions that are read at once."""
        chosen, longest = [], 0
        for i in order:
            longest = max(longest, len(pages[i]))
            if chosen and (len(chosen) == STEP_PAGES or (len(chosen) + 1) * longest > STEP_BLOCKS):
                yield chosen
                chosen, longest = [], len(pages[i])
            chosen.append(i)
        yield chosen

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12) -> None:
        """Fit to labels (NaN: unknown) with Adam."""
        rng, step, memory = np.random.default_rng(11), 0, {}
        steps = len(list(self.steps(np.arange(len(pages)), pages)))
        for _ in range(max(epochs, LEAST_STEPS // steps)):
            order = rng.permutation(len(pages))
            for chosen in self.steps(order, pages):
                x, mirror = self.padded([pages[i] for i in chosen])
                wanted = np.full(x.shape[:2], np.nan, dtype="f4")
                for row, i in enumerate(chosen):
                    wanted[row, : len(labels[i])] = labels[i]
                error = np.nan_to_num(self.scores(x, mirror) - wanted) / max(1, np.isfinite(wanted).sum())
                states = error[:, :, None] * self.out["w"]
                back = np.take_along_axis(states[:, :, HIDDEN:], mirror, 1)
                found = [
                    (self.out, {"w": np.einsum("pt,pth->h", error, self.states), "b": error.sum(keepdims=True)[0]}),
                    (self.ways[0].weights, self.ways[0].learn(x, states[:, :, :HIDDEN])),
                    (self.ways[1].weights, self.ways[1].learn(np.take_along_axis(x, mirror, 1), back)),
                ]
                step += 1
                for weights, gradients in found:
                    for name, g in gradients.items():
                        m, v = memory.get((id(weights), name), (0, 0))
                        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g**2
                        memory[id(weights), name] = m, v
                        weights[name] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are main text."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            scores = self.scores(*self.padded([pages[i] for i in chosen]))
            for row, i in enumerate(chosen):
                found[i] = scores[row, : len(pages[i])] > 0.5
        for way in self.ways:
            way.kept = []
        return found


def page_vectors(found: list[tuple[str, list[str]]]) -> np.ndarray:
    return np.array([vector(*b) for b in found]).reshape(-1, PATH_BITS + WORD_BITS + 1)


def without_hints(found: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
    """Blocks as they would be in a page whose names don't tell what they hold."""
    plain = set("html body div p h1 h2 h3 h4 h5 h6 ul ol li table tr td a span blockquote pre".split())
    return [(text, [n if n in plain else "div" for n in names]) for text, names in found]


def sample_pages(pages: DataFrame) -> list[str]:
    """At most ``TRAINING_PAGES`` whole pages, chosen by hash.

    The hashes are compared first, so that only the chosen pages reach the driver.
    """
    hashed = pages.where("html is not null").select(F.xxhash64("html").alias("hash"), "html")
    least = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()]
    chosen = hashed.where(F.col("hash") <= (least[-1] if least else 0)).groupBy("hash").agg(F.min("html").alias("html"))
    return [row.html for row in chosen.orderBy("hash").collect()]


def train_labeller(pages: DataFrame) -> Labeller:
    """Fit a labeller to a bounded sample of whole pages, each as it is and without telling names."""
    sample = [b for html in sample_pages(pages) if (b := blocks(html))]
    labeller = Labeller()
    if sample:
        labels = [np.array([hint(names) for _, names in b]) for b in sample]
        vectors = [page_vectors(b) for b in sample] + [page_vectors(without_hints(b)) for b in sample]
        labeller.train(vectors, labels + labels)
    return labeller


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page: page_id, url, text.

    White space inside a block becomes one space, and blocks are joined by an empty
    line.  Null or empty pages, and pages without an article, have an empty text.
    """
    labeller = train_labeller(pages)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [blocks(html.as_py()) for html in part.column(2)]
                kept = labeller.label([page_vectors(b) for b in found])
                texts = ("\n\n".join(b[0] for b, keep in zip(f, k) if keep) for f, k in zip(found, kept))
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    schema = "page_id bigint, url string, text string"
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, schema)
