"""Quality classifier: naive Bayes scaling of n-gram indicators under a linear hinge-loss model.

A document is the set of its words and word pairs, and of its runs of one to three word
shapes (capitals, last character, length, whether the word repeats the one before), all
hashed into a fixed number of slots. Each indicator is scaled by the log ratio of its shares
in both classes, vectors are brought to about length 1, and a linear model with squared
hinge loss is fitted by dual coordinate descent. A logistic curve fitted on rows left out
of that turns its margin into a score from 0 to 1.

Texts without a word (null, empty, blanks only) have the intercept as their margin.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm.text_columns import Words, map_texts, windows

SLOTS = 1 << 20

#: Added to a vector's squared length, so that a few words alone make no strong case.
LEAST_EVIDENCE = 20.0

#: Kinds of characters that shapes tell apart: others, digits, small letters (and non-ASCII), capitals, stops, symbols.
KINDS = np.zeros(256, np.uint64)
KINDS[48:58], KINDS[97:123], KINDS[128:], KINDS[65:91] = 1, 2, 2, 3
KINDS[[ord(c) for c in ",;:"]], KINDS[[ord(c) for c in ".!?"]], KINDS[[ord(c) for c in "#*$%&|<>"]] = 4, 5, 6


class MarginModel(NamedTuple):
    """Scale and weight of each slot, the intercept, and slope and offset of the logistic curve."""

    scale: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def _shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for the shape of each word."""
    again = np.zeros(len(hashes), np.uint64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    size = words.ends - words.starts
    long = (size > 2).astype(np.uint64) + (size > 25)
    first, second = words.raw[words.starts], words.raw[np.minimum(words.starts + 1, words.ends - 1)]
    return (((again * np.uint64(8) + KINDS[first]) * np.uint64(8) + KINDS[second]) * np.uint64(8)
            + KINDS[words.raw[words.ends - 1]]) * np.uint64(4) + long + np.uint64(1)


def _indicators(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and slot of every distinct indicator of the texts, by row, and the number of rows."""
    words = Words(part.column("_text"))
    hashes = words.hashes()
    pairs, first = windows(hashes, words.rows, 2)
    found, rows = [hashes, pairs], [words.rows, words.rows[first]]
    shapes = _shapes(words, hashes)
    for size in (1, 2, 3):
        runs, first = windows(shapes, words.rows, size)
        found.append(runs)
        rows.append(words.rows[first])
    slots, rows = np.concatenate(found) % np.uint64(SLOTS), np.concatenate(rows)
    keys = np.sort(rows.astype(np.int64) * SLOTS + slots.astype(np.int64))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys // SLOTS, keys % SLOTS, len(words.counts)


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the margins' labels best, by Newton steps."""
    positive, a, b = y.sum(), 1.0, 0.0
    goal = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        slope = np.array([(margin * (p - goal)).sum() + 1e-3 * a, (p - goal).sum()])
        v = p * (1 - p) + 1e-6
        curve = np.array([[(v * margin ** 2).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum()]])
        da, db = np.linalg.solve(curve, slope)
        a, b = a - np.clip(da, -5, 5), b - np.clip(db, -5, 5)
    return float(a), float(b)


def fit_margin_model(labelled: DataFrame, cost: float = 1.0, passes: int = 15, seed: int = 7) -> MarginModel:
    """Fit on labelled texts (``text``, ``label`` 0 or 1), which the caller bounds, as they meet on the driver.

    With one class only, every text scores that class's smoothed share.
    """
    def make():
        def step(part: pa.RecordBatch) -> dict:
            rows, slots, n = _indicators(part)
            cuts = np.searchsorted(rows, np.arange(n + 1))
            return {"slots": pa.ListArray.from_arrays(cuts.astype(np.int32), slots.astype(np.int32))}
        return step

    table = map_texts(labelled, make, "slots array<int>", keep=["label"]).toArrow()
    y = np.where(np.asarray(table["label"].to_numpy(), float) > 0, 1.0, -1.0)
    n, positive = len(y), int((y > 0).sum())
    if positive in (0, n):
        share = (positive + 1) / (n + 2)
        return MarginModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    column = table["slots"].combine_chunks()
    cuts = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
    flat = column.flatten().to_numpy()
    slots = [flat[cuts[i]:cuts[i + 1]] for i in range(n)]
    order = np.random.default_rng(seed).permutation(n)
    left_out, train = order[:n // 5], order[n // 5:]
    if len(np.unique(y[train])) < 2:
        left_out, train = order, order
    label_of = np.repeat(y, np.diff(cuts))
    used = np.zeros(n, bool)
    used[train] = True
    used = np.repeat(used, np.diff(cuts))
    good = np.bincount(flat[used & (label_of > 0)], minlength=SLOTS).astype(float)
    bad = np.bincount(flat[used & (label_of < 0)], minlength=SLOTS).astype(float)
    share = (good.sum() + 1) / (good.sum() + bad.sum() + 2)  # smoothed towards no evidence: a ratio of 1
    scale = np.log((good + share) / share) - np.log((bad + 1 - share) / (1 - share))
    rng, w, intercept, dual = np.random.default_rng(seed), np.zeros(SLOTS), 0.0, np.zeros(n)
    vectors = [scale[s] / np.sqrt((scale[s] ** 2).sum() + LEAST_EVIDENCE) for s in slots]
    damping = 0.5 / cost
    for _ in range(passes):
        for i in rng.permutation(train):
            s, x = slots[i], vectors[i]
            slope = y[i] * (w[s] @ x + intercept) - 1 + dual[i] * damping
            new = max(dual[i] - slope / (2 + damping), 0.0)
            if new != dual[i]:
                w[s] += (new - dual[i]) * y[i] * x
                intercept += (new - dual[i]) * y[i]
                dual[i] = new
    margins = np.array([w[slots[i]] @ vectors[i] + intercept for i in left_out])
    slope, offset = _logistic(margins, y[left_out])
    return MarginModel(scale.astype(np.float32), w.astype(np.float32), float(intercept), slope, offset)


def score_quality(documents: DataFrame, model: MarginModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``quality`` (0 to 1, higher: the class labelled 1 is likelier)."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        scale, weights, intercept, slope, offset = shared.value
        product, square = scale * weights, scale * scale

        def step(part: pa.RecordBatch) -> dict:
            rows, slots, n = _indicators(part)
            length = np.sqrt(np.bincount(rows, square[slots], n) + LEAST_EVIDENCE)
            margin = np.bincount(rows, product[slots], n) / length + intercept
            return {"quality": 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))}
        return step

    return map_texts(documents, make, "quality double", text, keep)
