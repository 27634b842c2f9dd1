"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A page is cut into its leaf blocks.  Each block is described by the tags and
attribute words of its ancestors and by simple measures of its text; the
field weighs these together with the labels of neighbouring blocks, and
Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag that never closes ends at the next "<" outside quotes. Every alternative takes what it has read, so that broken
# pages are read once as well.
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*+>|\Z)"
    r"|</?([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?|<[!?][^>]*+>?|[^<]++|<", re.S | re.I
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Tags inside a block; every other tag begins a new one.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Ancestors that describe a block, counted from the top of the page.
_DEPTH = 512
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Labelled pages used for fitting, at most.
LABELLED_PAGES = 2000


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """(text, features) of every block with text, in page order; character references decoded."""
    blocks: list[tuple[str, tuple[str, ...]]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            share = min(int(4 * linked / len(text)), 4)
            measures = (
                f"length {len(text).bit_length()}", f"links {share}", f"end {text[-1] in '.!?:;»”'}", f"in {stack[-1][0]}",
                f"commas {min(text.count(',') + text.count('. '), 4)}", f"mark {text[0] in '©®'}",
            )
            blocks.append((text, (*measures, *sorted(stack[-1][1]))))
        parts.clear()
        linked = 0

    for part in _PARTS.finditer(page):
        tag = part[2]
        if tag is None:
            if part[0][0] != "<" or part[0] == "<":
                parts.append(part[0])
                linked += len(part[0]) * (in_link > 0)
            continue
        tag, closing = tag.lower(), part[0][1] == "/"
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        close()
        if tag in _VOID:
            continue
        if closing or tag in ("p", "li", "td", "tr", "option", "dd", "dt") and stack[-1][0] == tag:
            ended = "" if opened[tag] else tag
            while ended != tag:
                ended = stack.pop()[0]
                opened[ended] -= 1
        if not closing and not part[0].endswith("/>"):
            about = stack[-1][1]
            if len(stack) <= _DEPTH:
                names = {w.lower() for m in _NAMES.finditer(part[3]) for w in _WORDS.findall(m[1] or m[2] or m[3] or "")}
                about = about | {f"under {tag}"} | {f"named {w}" for w in names}
            stack.append((tag, about))
            opened[tag] += 1
    close()
    return blocks


class BlockField:
    """Weights of the field: one per feature for the label "main text", and one per pair of neighbouring labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps.tolist()

    def main_text(self, page: str) -> str:
        """The blocks that the best labelling of the page calls main text, joined by line breaks."""
        blocks = page_blocks(page)
        other, main, back = 0.0, 0.0, []
        (oo, om), (mo, mm) = self.steps
        for i, (_, features) in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in features)
            if not i:
                oo_, om_, mo_, mm_ = 0.0, 0.0, -np.inf, -np.inf
            else:
                oo_, om_, mo_, mm_ = oo, om, mo, mm
            back.append((main + mo_ > other + oo_, main + mm_ > other + om_))
            other, main = max(other + oo_, main + mo_), own + max(other + om_, main + mm_)
        label, kept = main > other, []
        for (text, _), origin in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(text)
            label = origin[label]
        return "\n".join(reversed(kept))


def fit_field(pages: list[tuple[str, str]], rounds: int = 250, penalty: float = 0.02) -> BlockField:
    """Maximum-likelihood weights from (html, main text) pairs, by adaptive gradient steps.

    A block is main text if it is one of the lines of the page's main text.
    """
    if not pages:
        return BlockField({}, np.zeros((2, 2)))
    numbers: dict[str, int] = {}
    at, feature, sizes, truth = [], [], [], []
    width = max(1, *(len(page_blocks(p)) for p, _ in pages))
    for n, (page, main) in enumerate(pages):
        blocks, lines = page_blocks(page), set(main.split("\n"))
        sizes.append(len(blocks))
        truth.append([text in lines for text, _ in blocks] + [False] * (width - len(blocks)))
        for i, (_, features) in enumerate(blocks):
            for f in features:
                at.append(n * width + i)
                feature.append(numbers.setdefault(f, len(numbers)))
    at, feature, y = np.array(at, np.int64), np.array(feature, np.int64), np.array(truth, np.int64).reshape(-1, width)
    live = np.arange(width) < np.array(sizes)[:, None]
    weights, steps = np.zeros(len(numbers)), np.zeros((2, 2))
    memory, step_memory = np.full(len(numbers), 1e-6), np.full((2, 2), 1e-6)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][live[:, 1:]], y[:, 1:][live[:, 1:]]), 1)
    for _ in range(rounds):
        own = np.bincount(at, weights[feature], y.size).reshape(y.shape)
        scores = np.stack([np.zeros_like(own), own], axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(live[:, t, None], moved, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(live[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        likely = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        slope = np.bincount(feature, ((y - likely) * live).ravel()[at], len(numbers)) - penalty * weights
        both = ahead[:, :-1, :, None] + steps + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        step_slope = pairs - (np.exp(both) * live[:, 1:, None, None]).sum(axis=(0, 1)) - penalty * steps
        memory += slope**2
        step_memory += step_slope**2
        weights += 0.5 * slope / np.sqrt(memory)
        steps += 0.5 * step_slope / np.sqrt(step_memory)
    return BlockField(dict(zip(numbers, weights.tolist())), steps)


def extract_main_text(pages: DataFrame, labelled: DataFrame, most: int = LABELLED_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    ``labelled`` holds example pages (html, main_text), of which at most
    ``most`` are used, always the same ones; without any, every block counts as undecided and the
    text is empty.  A null page is empty; a tag that never closes ends where the next one begins; repeated rows each get their row; an
    empty table gives no rows; further columns are ignored.
    """
    examples = labelled.select("html", "main_text").where("html IS NOT NULL AND main_text IS NOT NULL")
    chosen = examples.orderBy(F.xxhash64("html", "main_text"), "html", "main_text").limit(most)
    field = fit_field([(r.html, r.main_text) for r in chosen.collect()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [field.main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.selectExpr("CAST(page_id AS bigint) AS page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )
