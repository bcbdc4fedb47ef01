"""Toxicity by multiple-instance learning: labels of documents train scores of sentences.

A sentence is toxic with probability ``sigmoid(b + sum of its features' weights)``, where its
features are its distinct words and their first letters (insults are inflected); a document
is toxic if any of its sentences is (noisy-or: one minus the product of what remains). Only
documents carry labels, so the weights are fitted through that product, and the fitted
sentence scores then tell which sentences offend.

Null and empty texts have no sentence and score 0. Repeated rows score alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm.text_columns import ALPHANUMERIC, Words, map_texts

SLOTS = 1 << 18

#: Bytes of a word's beginning.
BEGINNING = 5

#: The score of a sentence of no matter stays below sigmoid(-6), so that long documents don't add it up.
HIGHEST_BIAS = -6.0

#: Bytes that end a sentence: line end, exclamation mark, full stop and question mark.
STOPS = np.zeros(256, bool)
STOPS[[10, 33, 46, 63]] = True


class SentenceModel(NamedTuple):
    """Weight of each hashed word, and the score of a sentence without any known word."""

    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The index of each sentence's first word, and its row. Stops and text ends part sentences."""
    stops = np.concatenate(([0], np.cumsum(STOPS[words.raw])))
    at = stops[words.starts]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (words.rows[1:] != words.rows[:-1]))) if len(at) else at > 0
    first = np.flatnonzero(new)
    return first, words.rows[first]


def _slots(words: Words) -> np.ndarray:
    """Two features of every word: the hash of the word, and that of its beginning."""
    both = np.stack((words.hashes(), words.hashes(BEGINNING) + np.uint64(1)), 1)
    return (both % np.uint64(SLOTS)).astype(np.int32)


def fit_sentence_model(labelled: DataFrame, rounds: int = 400, rate: float = 0.3, penalty: float = 2e-4,
                       least_documents: int = 3, least_ratio: float = 3.0) -> SentenceModel:
    """Fit on labelled texts (``text``, ``label`` 0 or 1), which the caller bounds, as they meet on the driver.

    Only features that are ``least_ratio`` times as common among toxic documents as among the
    others, and in ``least_documents`` of them, get a weight; the rest would only tell single
    documents apart. Without any toxic example every score is near 0.
    """
    def make():
        def step(part: pa.RecordBatch) -> dict:
            words = Words(part.column("_text"), ALPHANUMERIC)
            begins = np.zeros(len(words.starts), np.int32)
            begins[_sentences(words)[0]] = 1
            cuts = 2 * words.bounds.astype(np.int32)
            return {"slots": pa.ListArray.from_arrays(cuts, _slots(words).ravel()),
                    "sentences": pa.ListArray.from_arrays(cuts, np.repeat(np.cumsum(begins, dtype=np.int32), 2))}
        return step

    table = map_texts(labelled, make, "slots array<int>, sentences array<int>", keep=["label"]).toArrow()
    y = np.asarray(table["label"].to_numpy(), float)
    weights, bias = np.zeros(SLOTS), -6.0
    if not len(y) or not y.any():
        return SentenceModel(weights.astype(np.float32), bias)
    lists = table["slots"].combine_chunks()
    counts = np.asarray(lists.value_lengths().to_numpy(), np.int64)
    slots = lists.flatten().to_numpy()
    sentences = table["sentences"].combine_chunks().flatten().to_numpy()
    rows = np.repeat(np.arange(len(y), dtype=np.int32), counts)
    once = rows * np.int64(SLOTS) + slots
    once.sort()
    once = once[np.concatenate(([True], once[1:] != once[:-1]))]
    toxic_row = y[once // SLOTS] > 0
    in_toxic = np.bincount(once[toxic_row] % SLOTS, minlength=SLOTS)
    in_others = np.bincount(once[~toxic_row] % SLOTS, minlength=SLOTS)
    del once, toxic_row
    telling = (in_toxic >= least_documents) & (
        in_toxic * (len(y) - y.sum() + 1) >= least_ratio * (in_others + 0.5) * y.sum())
    new = np.concatenate(([True], (sentences[1:] != sentences[:-1]) | (rows[1:] != rows[:-1])))
    first = np.flatnonzero(new)
    sentence, sentence_row = np.cumsum(new) - 1, rows[first]
    used = telling[slots]
    distinct = np.unique(sentence[used] * SLOTS + slots[used])
    sentence, slots = distinct // SLOTS, distinct % SLOTS
    names, slots = np.unique(slots, return_inverse=True)
    w, speed, speed_b = np.zeros(len(names)), np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        z = np.clip(bias + np.bincount(sentence, w[slots], len(first)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        rest = np.bincount(sentence_row, np.log1p(-p * (1 - 1e-9)), len(y))
        toxic = -np.expm1(rest)
        # d(log likelihood)/dz of a sentence: p * (1 - P) / P in toxic documents, -p in others
        pull = p * np.where(y > 0, np.exp(rest) / np.maximum(toxic, 1e-9), -1.0)[sentence_row]
        slope = np.bincount(slots, pull[sentence], len(names)) / len(y)
        slope_b = pull.sum() / len(y)
        speed, speed_b = speed + slope ** 2, speed_b + slope_b ** 2
        w = w + rate * slope / np.sqrt(speed)
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty / np.sqrt(speed), 0)  # few words matter
        bias = min(bias + rate * slope_b / np.sqrt(speed_b), HIGHEST_BIAS)
    weights[names] = w
    return SentenceModel(weights.astype(np.float32), float(bias))


def score_toxicity(documents: DataFrame, model: SentenceModel, text: str = "text", keep: list[str] | None = None,
                   offending: float = 0.3) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending``, the sentences that score at least that much by themselves."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        weights, bias = shared.value

        def step(part: pa.RecordBatch) -> dict:
            words = Words(part.column("_text"), ALPHANUMERIC)
            first, rows = _sentences(words)
            n = len(words.counts)
            if not len(first):
                return {"toxicity": np.zeros(n), "offending": pa.array([[]] * n, pa.list_(pa.string()))}
            sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words.starts))))
            slots = _slots(words)
            heavy = np.nonzero(weights[slots])
            distinct = np.unique(sentence[heavy[0]] * SLOTS + slots[heavy])
            z = np.clip(bias + np.bincount(distinct // SLOTS, weights[distinct % SLOTS], len(first)), -30, 30)
            p = 1 / (1 + np.exp(-z))
            found: list[list[str]] = [[] for _ in range(n)]
            last = np.append(first[1:], len(words.starts)) - 1
            for k in np.flatnonzero(p >= offending):
                found[rows[k]].append(words.raw[words.starts[first[k]]:words.ends[last[k]]].tobytes().decode())
            return {"toxicity": np.clip(-np.expm1(np.bincount(rows, np.log1p(-p * (1 - 1e-9)), n)), 0, 1),
                    "offending": pa.array(found, pa.list_(pa.string()))}
        return step

    return map_texts(documents, make, "toxicity double, offending array<string>", text, keep)
