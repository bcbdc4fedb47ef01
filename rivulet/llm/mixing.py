"""Mixing documents to target weights of domains that nobody labelled, by soft membership.

A naive Bayes classifier, fitted on a labelled table, gives every document a probability for
each domain. Its tokens count towards all domains by those. Rates (how often a document is
to be drawn) are then fitted so that the expected tokens of each domain match the targets:
least squares over all documents at once, with every rate at or above a floor of 0 or
more, by accelerated projected gradient. Each domain's difference counts by its share of all
tokens, so rare ones get there as fast as others. A step needs the sums of all documents'
expected tokens, which tasks add up; only two numbers per domain reach the driver.

Null and empty texts have no tokens: they get the rate that their prior asks for. Without
any labelled row there is no domain and every rate is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text_columns import Words, flat_map_texts, map_texts, sum_by

SLOTS = 1 << 16

#: A text's evidence counts as that of this many words at most, which keeps memberships soft.
EVIDENCE = 30.0


class Domains(NamedTuple):
    """Names of the domains, their log shares among labelled documents, and log chances of hashed words."""

    names: list[str]
    priors: np.ndarray
    chances: np.ndarray


def _slots(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(SLOTS)).astype(np.int64)


def fit_domains(labelled: DataFrame, domain: str, text: str = "text") -> Domains:
    """Fit on rows with a text and a domain; rows without a domain are left out."""
    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(part.column("_text"))
            names, number = np.unique(np.array(part.column(0).to_pylist(), object), return_inverse=True)
            # Slot SLOTS counts the documents.
            keys, n = sum_by(np.concatenate((number[words.rows] * (SLOTS + 1) + _slots(words), number * (SLOTS + 1) + SLOTS)))
            return pa.RecordBatch.from_arrays([pa.array(names[keys // (SLOTS + 1)], pa.string()), pa.array((keys % (SLOTS + 1)).astype(np.int32)),
                                               pa.array(n.astype(np.int64))], ["domain", "slot", "n"])
        return step

    rows = labelled.filter(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("_domain"), F.col(text).alias("_words"))
    counts = (flat_map_texts(rows, make, "domain string, slot int, n long", "_words", ["_domain"])
              .groupBy("domain", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["domain"].to_pylist()))
    table = np.zeros((len(names), SLOTS + 1))
    table[np.searchsorted(names, counts["domain"].to_pylist()) if names else [], counts["slot"].to_numpy()] = counts["n"].to_numpy()
    words = table[:, :SLOTS] + 0.1
    priors = (table[:, SLOTS] + 1) / (table[:, SLOTS].sum() + len(names) or 1)
    return Domains(names, np.log(priors), np.log(words / words.sum(1, keepdims=True)).astype(np.float32))


class Rates(NamedTuple):
    """What each step moved the domains by; a document's rate follows from that and its memberships."""

    moves: list[np.ndarray]
    floor: float
    pull: float


def _follow(p: np.ndarray, rates: Rates) -> tuple[np.ndarray, np.ndarray]:
    """The rates after all steps, and where the next step starts from (ahead of them, by the last change)."""
    rate = ahead = np.ones(len(p))
    for k, move in enumerate(rates.moves):
        new = np.maximum(ahead - (p @ move + rates.pull * (ahead - 1)) / (1 + rates.pull), rates.floor)
        ahead = new + k / (k + 3) * (new - rate)
        rate = new
    return rate, ahead


def _rate(p: np.ndarray, rates: Rates) -> np.ndarray:
    """The final rate of each row of memberships; 1 where nothing was fitted."""
    return _follow(p, rates)[0] if rates.moves else np.ones(len(p))


def _memberships(batch: pa.RecordBatch, k: int) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("memberships")).flatten().to_numpy().reshape(-1, k)


def add_memberships(documents: DataFrame, domains: Domains, text: str = "text", keep: list[str] | None = None,
                    rates: Rates | None = None) -> DataFrame:
    """Add ``tokens`` (words) and ``memberships``, the probability of each domain in the order of ``domains``.

    With ``rates``, also add ``rate`` in the same pass: ``add_rates`` on top would take a second Python worker for each core.
    """
    shared = documents.sparkSession.sparkContext.broadcast((domains.priors, domains.chances))

    def make():
        priors, chances = shared.value

        def step(part: pa.RecordBatch) -> dict:
            words = Words(part.column("_text"))
            slots, n, k = _slots(words), len(words.counts), len(priors)
            weight = np.minimum(EVIDENCE, words.counts) / np.maximum(words.counts, 1)
            logs = np.stack([priors[d] + weight * np.bincount(words.rows, chances[d][slots], n) for d in range(k)], 1) if k else np.zeros((n, 0))
            p = np.exp(logs - logs.max(1, keepdims=True)) if k else logs
            p = p / p.sum(1, keepdims=True) if k else p
            made = {"tokens": words.counts.astype(np.int64),
                    "memberships": pa.ListArray.from_arrays((np.arange(n + 1) * k).astype(np.int32), p.ravel())}
            return made if rates is None else made | {"rate": _rate(p, rates)}
        return step

    fields = "tokens long, memberships array<double>" + (", rate double" if rates is not None else "")
    return map_texts(documents, make, fields, text, keep)


def fit_rates(members: DataFrame, domains: Domains, weights: dict[str, float], floor: float = 0.0,
              tolerance: float = 5e-3, pull: float = 1e-3) -> Rates:
    """Fit rates of ``members`` (``tokens``, ``memberships``) to the ``weights`` of domains (others: 0).

    With a ``floor`` of 0 the total stays what it is. With a higher one, the total grows until
    no domain has to shrink. ``pull`` draws rates towards 1 where the targets leave a choice.
    Steps end when every domain is within ``tolerance`` (a share) of its target or, where
    rates cannot meet the targets, when the domains no longer move.
    """
    k, rates = len(domains.names), Rates([], floor, pull)
    goal = np.array([weights.get(name, 0.0) for name in domains.names], float)
    if not k or not goal.sum():
        return rates

    def expected(now: Rates) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 * k + 1)
            for batch in batches:
                p = _memberships(batch, k)
                tokens = batch.column(0).to_numpy()
                rate, ahead = _follow(p, now)
                total[:k] += (tokens * ahead) @ p
                total[k:-1] += (tokens * rate) @ p
                total[-1] += tokens.sum()
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        parts = members.select("tokens", "memberships").mapInArrow(run, "sums array<double>")
        sums = parts.agg(*[F.sum(F.col("sums")[i]) for i in range(2 * k + 1)]).first()
        return np.array([x or 0.0 for x in sums])

    first = expected(rates)
    total = first[-1]
    if not total:
        return rates
    share, goal = first[:k] / total, goal / goal.sum()
    if floor > 0:
        goal = goal * (share / np.maximum(goal, 1e-9))[goal > 0].max() * floor
    ahead, reached, moved = share, share, np.inf
    while (np.abs(reached - goal) > tolerance * np.maximum(goal, tolerance)).any() and moved > 1e-5:
        rates.moves.append(np.where(share > 0, (ahead - goal) / np.where(share > 0, share, 1), 0))
        sums = expected(rates) / total
        moved = np.abs((sums[k:-1] - reached) / np.maximum(goal, tolerance)).max()
        ahead, reached = sums[:k], sums[k:-1]
    return rates


def add_rates(members: DataFrame, rates: Rates) -> DataFrame:
    """Add ``rate`` to rows with ``tokens`` and ``memberships``; an input column of that name is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = len(rates.moves[0]) if rates.moves else 0
            rate = _rate(_memberships(batch, k), rates) if k else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    source = members.drop("rate")
    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField("rate", T.DoubleType())]))


def draws(key: str) -> Column:
    """How often a row is drawn: its ``rate``, rounded up or down by a hash of its key, so that sums keep to it."""
    chance = F.pmod(F.xxhash64(F.lit("draw"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(F.col("rate") + chance).cast("int")
