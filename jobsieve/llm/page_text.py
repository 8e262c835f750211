"""Main text of web pages, found by a recurrent labeller of blocks.

A page is a sequence of leaf blocks. Each block has a vector of its hashed tag
path, its hashed words and a few measures; a bidirectional LSTM in numpy reads
the sequence both ways, so every block is classified with the whole page as
context. The labeller is trained on the pages at hand: blocks of a bounded
sample are set into many layouts whose parts are known to be article or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.page_blocks import Block, blocks_of, path_names
from jobsieve.llm.words import owners, slices, spans, texts_of

_PATHS, _WORDS, _MEASURES, _HIDDEN = 256, 32, 5, 16
_INPUTS = _PATHS + _WORDS + _MEASURES

# Containers of article text and of everything else, as tag and class.
ARTICLE = ["article", "main", "main article", "div content", "div post-content", "div article-body", "div entry-content",
           "section story", "div main", "div page-text", "article post"]
OTHER = ["nav", "nav menu", "header", "footer", "aside", "aside sidebar", "div ad", "div ads", "div advert", "div banner",
         "div sponsored", "div promo", "div sidebar", "div widget", "div related", "div menu", "div navbar", "div breadcrumb",
         "div cookie-notice", "div notice", "div consent", "div alert", "form", "form search", "div newsletter", "div comments",
         "section comments", "div comment", "ol comment-list", "div share", "div social", "div footer", "div header",
         "div site-footer", "div copyright", "div login", "div popup"]
_ARTICLE_LEAVES = ["p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"]
_OTHER_LEAVES = ["p", "li", "div", "h3", "", "label", "button", "td"]


def _page_inputs(pages: list[list[Block]]) -> np.ndarray:
    """One row of inputs for each block of the pages."""
    blocks = [block for page in pages for block in page]
    inputs = np.zeros((len(blocks), _INPUTS), np.float32)
    words = spans(texts_of(pa.array([block.text for block in blocks], pa.string())), lower=True)
    counts = np.bincount(owners(words.first) * _WORDS + (words.hash % np.uint64(_WORDS)).astype(np.int64),
                         minlength=len(blocks) * _WORDS).reshape(len(blocks), _WORDS)
    n_words = np.diff(words.first)
    inputs[:, _PATHS:_PATHS + _WORDS] = counts / np.maximum(n_words, 1)[:, None]
    known: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in enumerate(blocks):
        if block.path not in known:
            known[block.path] = np.array([crc32(name.encode()) % _PATHS for name in block.path], np.int64)
        inputs[row, known[block.path]] = 1
    place = np.concatenate([np.linspace(0, 1, len(page)) for page in pages]) if pages else np.zeros(0)
    inputs[:, -_MEASURES:] = np.column_stack([
        np.log1p(n_words) / 5, [block.linked for block in blocks], [block.text[-1:] in ".!?:;\"" for block in blocks],
        place, np.ones(len(blocks))]) if blocks else 0
    return inputs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over padded sequences, with one output per step."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        random = np.random.default_rng(4)
        shapes = [(_INPUTS, 4 * _HIDDEN), (_HIDDEN, 4 * _HIDDEN)] * 2 + [(2 * _HIDDEN + 1,)]
        self.weights = weights or [random.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]

    def _read(self, inputs: np.ndarray, mask: np.ndarray, side: int) -> tuple[np.ndarray, list[tuple]]:
        """States of one direction: inputs are (step, page, input)."""
        into, around = self.weights[2 * side:2 * side + 2]
        state = np.zeros((inputs.shape[1], _HIDDEN), np.float32)
        cell, gates_in = state, inputs @ into
        states, trace = np.zeros((*inputs.shape[:2], _HIDDEN), np.float32), []
        for step in range(len(inputs))[::-1 if side else 1]:
            gates = gates_in[step] + state @ around
            opened = _sigmoid(gates[:, :3 * _HIDDEN])
            keep, write, show = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * _HIDDEN:])
            alive = mask[step][:, None]
            before, old = cell, state
            cell = (keep * cell + write * new) * alive
            shown = np.tanh(cell)
            state = show * shown * alive
            states[step] = state
            trace.append((step, old, before, keep, write, show, new, shown, alive))
        return states, trace

    def scores(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = [self._read(inputs, mask, side)[0] for side in (0, 1)]
        return _sigmoid(np.concatenate(states, axis=2) @ self.weights[4][:-1] + self.weights[4][-1])

    def slopes(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss, by backpropagation through time."""
        (ahead, trace_ahead), (back, trace_back) = (self._read(inputs, mask, side) for side in (0, 1))
        states = np.concatenate([ahead, back], axis=2)
        error = (_sigmoid(states @ self.weights[4][:-1] + self.weights[4][-1]) - labels) * mask / mask.sum()
        out = np.append(np.tensordot(error, states, 2), error.sum()).astype(np.float32)
        slopes = []
        for side, trace in enumerate((trace_ahead, trace_back)):
            into, around = self.weights[2 * side:2 * side + 2]
            reach = error[:, :, None] * self.weights[4][side * _HIDDEN:(side + 1) * _HIDDEN]
            gates = np.zeros((*inputs.shape[:2], 4 * _HIDDEN), np.float32)
            around_slope = np.zeros_like(around)
            from_state = from_cell = np.zeros(ahead.shape[1:], np.float32)
            for step, old, before, keep, write, show, new, shown, alive in reversed(trace):
                state = (reach[step] + from_state) * alive
                cell = (from_cell + state * show * (1 - shown * shown)) * alive
                gates[step] = np.concatenate([
                    cell * before * keep * (1 - keep), cell * new * write * (1 - write), state * shown * show * (1 - show),
                    cell * write * (1 - new * new)], axis=1)
                around_slope += old.T @ gates[step]
                from_state, from_cell = gates[step] @ around.T, cell * keep
            slopes += [np.tensordot(inputs, gates, ((0, 1), (0, 1))), around_slope]
        return [*slopes, out]

    def train(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], passes: int, rate: float = 0.01) -> None:
        """Adam over the batches, ``passes`` times."""
        means = [np.zeros_like(one) for one in self.weights]
        squares = [np.zeros_like(one) for one in self.weights]
        for count, batch in enumerate(batches * passes, 1):
            for weight, mean, square, slope in zip(self.weights, means, squares, self.slopes(*batch), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** count)) / (np.sqrt(square / (1 - 0.999 ** count)) + 1e-8)


def _padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and mask as (step, page, ...)."""
    sizes = np.array([len(page) for page in pages])
    mask = np.arange(sizes.max(initial=0))[:, None] < sizes
    inputs = np.zeros((*mask.shape, _INPUTS), np.float32)
    inputs.transpose(1, 0, 2)[mask.T] = _page_inputs(pages)
    return inputs, mask


def _layout(random: np.random.Generator, texts: list[Block]) -> tuple[list[Block], list[bool]]:
    """A page made of blocks' texts in containers of known kind."""
    page, labels = [], []
    shell = [["html", "body"], ["html", "body", "div"], ["html", "body", "div", ".page"], ["html", "body", "div", ".container"]]
    shell = shell[random.integers(len(shell))]
    parts = [str(random.choice(OTHER)) for _ in range(random.integers(0, 5))]
    where = int(random.integers(0, len(parts) + 1))
    inner = str(random.choice(OTHER)) if random.random() < 0.3 else ""
    for container in [*parts[:where], "*", *parts[where:]]:
        good = container == "*"
        kind, *name = (str(random.choice(ARTICLE)) if good else container).split()
        path = [*shell, *path_names(kind, f'class="{" ".join(name)}"')]
        for _ in range(random.integers(1, 14 if good else 7)):
            block = texts[random.integers(len(texts))]
            aside = good and inner and random.random() < 0.15
            leaf = str(random.choice(_ARTICLE_LEAVES if good and not aside else _OTHER_LEAVES))
            within = path_names(inner.split()[0], f'class="{inner.split()[-1]}"') if aside else []
            words = block.text.split()
            short = not good and random.random() < 0.6
            page.append(Block(" ".join(words[:random.integers(1, 9)]) if short else block.text,
                              (*path, *within, *([leaf] if leaf else [])), float(short and random.random() < 0.7)))
            labels.append(good and not aside)
    if random.random() < 0.8:
        page.insert(0, Block(page[0].text[:60], ("html", "head", "title"), 0.0))
        labels.insert(0, False)
    return page, labels


def train_labeller(pages: DataFrame, page_id: str = "page_id", html: str = "html", most_pages: int = 300,
                   layouts: int = 3000, passes: int = 4) -> list[np.ndarray]:
    """Weights of a labeller trained in one task on ``layouts`` made-up layouts
    that hold the blocks of at most ``most_pages`` pages, those with the
    smallest id hashes. Without pages the labeller is trained on a stock text."""
    order = F.xxhash64(F.col(page_id), F.col(html))
    sample = pages.select(F.col(html).cast("string").alias("html"), order.alias("order")).orderBy("order", "html").limit(most_pages)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [block for batch in batches for page in batch.column(0).to_pylist() for block in blocks_of(page)]
        texts = texts or [Block("A line of text that stands for any other.", (), 0.0)]
        random = np.random.default_rng(6)
        made = sorted((_layout(random, texts) for _ in range(layouts)), key=lambda one: len(one[0]))
        ready = []
        for start in range(0, len(made), 50):
            inputs, mask = _padded([page for page, _ in made[start:start + 50]])
            labels = np.zeros(mask.shape, np.float32)
            labels.T[mask.T] = [label for _, own in made[start:start + 50] for label in own]
            ready.append((inputs, mask, labels))
        random.shuffle(ready)
        model = BlockLabeller()
        model.train(ready, passes)
        yield pa.RecordBatch.from_arrays([pa.array([one.tobytes() for one in model.weights], pa.binary())], ["weights"])

    found = sample.select("html").repartition(1).mapInArrow(train, "weights binary").collect()
    return [np.frombuffer(row[0], np.float32).reshape(one.shape).copy()
            for row, one in zip(found, BlockLabeller().weights, strict=True)]


def main_text(html: Column, weights: list[np.ndarray]) -> Column:
    """The article of each whole page: its blocks in page order, one a line.
    Null and empty pages, and pages without an article, give an empty text."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        model = BlockLabeller(weights)
        texts: list[str] = []
        for part in slices(column):
            pages = [blocks_of(page) for page in part.to_pylist()]
            kept = [""] * len(pages)
            order = sorted(range(len(pages)), key=lambda page: len(pages[page]))
            start = 0
            while start < len(order):
                # Pages of like length are read together, about 4096 blocks at once.
                longest = max(len(pages[order[min(start + 63, len(order) - 1)]]), 1)
                group = order[start:start + max(1, min(64, 4096 // longest))]
                start += len(group)
                good = model.scores(*_padded([pages[page] for page in group])) >= 0.5
                for place, page in enumerate(group):
                    kept[page] = "\n".join(block.text for block, keep in zip(pages[page], good[:, place], strict=False) if keep)
            texts += kept
        return pa.array(texts, pa.string())

    return extract(html.cast("string"))
