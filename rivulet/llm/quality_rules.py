"""Quality rules for texts: fixed limits, then robust multivariate outliers per language and source.

Each text is described by a few statistics (length, word length, symbols, repeated lines,
repeated passages), transformed so that ordinary texts form one roundish cloud. What is
ordinary is estimated per language and source by the minimum covariance determinant: mean
and covariance of the tightest three quarters of a group's texts, found by concentration
steps, so that junk cannot move the estimate that judges it. Texts beyond a Mahalanobis
distance are rejected.

All steps are aggregates over all texts of a group, whatever its size; the parameters have
one row per group and are sent to all tasks if they are few. Small groups lean on common variances. A null language or source is a
group of its own; texts that fail the fixed limits take no part in the estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_columns import NOT_BLANK, Words, map_texts, mix, saved, sum_by, windows
from rivulet.operators.joins import checked_small_side

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

#: All bytes but the line end, so that the "words" between them are lines.
IN_LINE = np.ones(256, bool)
IN_LINE[10] = False

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEATED = 5


def _row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])


def text_statistics(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add statistics of each whole text; all are 0 where it is null or has no word.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in runs of five words
    that the text has twice or more.
    """
    def make():
        def step(part: pa.RecordBatch) -> dict:
            column = part.column("_text")
            words = Words(column, NOT_BLANK, lower=False)
            n = len(words.counts)
            lines = Words(column, IN_LINE, lower=False)
            worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
            keys = mix(lines.hashes() + lines.rows.astype(np.uint64))[worded]
            rows = lines.rows[worded]
            order = np.argsort(keys, kind="stable")
            again = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
            runs, first = windows(words.hashes(), words.rows, REPEATED)
            runs = mix(runs + words.rows[first].astype(np.uint64))
            found, times = sum_by(runs)
            found = found[times > 1]
            edge = np.zeros(len(words.rows) + 1, np.int64)
            if len(found):
                twice = first[found[np.minimum(np.searchsorted(found, runs), len(found) - 1)] == runs]
                edge += np.bincount(twice, minlength=len(edge)) - np.bincount(twice + REPEATED, minlength=len(edge))
            raw = words.raw
            return {"n_words": words.counts.astype(np.int64),
                    "word_chars": _row_sums(NOT_BLANK[raw] & ((raw & 0xC0) != 0x80), words.offsets).astype(np.int64),
                    "n_symbols": _row_sums(SYMBOLS[raw], words.offsets).astype(np.int64),
                    "n_dup_lines": np.bincount(rows[order][again], minlength=n).astype(np.int64),
                    "n_repeat_words": np.bincount(words.rows, np.cumsum(edge)[:-1] > 0, n).astype(np.int64)}
        return step

    return map_texts(documents, make, STATISTICS, text, keep)


def _features() -> list[tuple[Column, float]]:
    """The transformed statistics, and the least standard deviation that each is given."""
    words, chars = F.col("n_words"), F.greatest("word_chars", F.lit(1))
    return [
        (F.log1p(words), 1.0),
        (F.log((chars + 250) / (words + 50)), 0.1),  # as if 50 words of 5 letters came first: few words say little
        (F.sqrt(F.col("n_symbols") / chars), 0.05),
        (F.log1p("n_dup_lines"), 0.4),
        (F.sqrt(F.col("n_repeat_words") / F.greatest(words, F.lit(1))), 0.1),
    ]


def _cumulative(k: int) -> tuple[np.ndarray, np.ndarray]:
    """Points, and the chi-square distribution with ``k`` degrees of freedom at them."""
    x = np.linspace(0, 200, 400_001)
    density = x ** (k / 2 - 1) * np.exp(-x / 2) / (2 ** (k / 2) * math.gamma(k / 2))
    return x, np.cumsum(density) * (x[1] - x[0])


def _chi_square(p: float, k: int) -> float:
    """The ``p`` quantile of the chi-square distribution with ``k`` degrees of freedom."""
    x, cumulative = _cumulative(k)
    return float(x[np.searchsorted(cumulative, p)])


def add_robust_distance(rows: DataFrame, groups: list[str], features: list[tuple[Column, float]], used: Column,
                        share: float = 0.75, steps: int = 3, prior: float = 30.0) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each row from its group's robust centre.

    ``used`` tells which rows take part in the estimates. ``prior`` is how many rows the least
    deviations count for, which keeps covariances of small or constant groups invertible.
    Null where a group has no row in use.
    """
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    floors = [least for _, least in features]
    grouping = [F.coalesce(F.col(f"`{g}`").cast("string"), F.lit("")).alias(f"_g{i}") for i, g in enumerate(groups)]
    grouping = grouping or [F.lit("").alias("_g0")]
    names = [f"_g{i}" for i in range(len(grouping))]
    base = rows.select("*", *grouping, *[c.cast("double").alias(f"_x{i}") for i, (c, _) in enumerate(features)], used.alias("_used"))
    inside = _chi_square(share, k)
    # Variances of the tightest share are too small by this factor where the cloud is normal.
    narrow = float(np.interp(inside, *_cumulative(k + 2)) / share)

    def parameters(chosen: DataFrame) -> DataFrame:
        sums = chosen.groupBy(*names).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f"_x{i}") for i in range(k)]).alias("mean"),
            F.array(*[F.covar_pop(f"_x{i}", f"_x{j}") for i, j in pairs]).alias("spread"))

        def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = []
                for n, spread in zip(batch.column("n").to_pylist(), batch.column("spread").to_pylist(), strict=True):
                    matrix = np.zeros((k, k))
                    for (i, j), v in zip(pairs, spread, strict=True):
                        matrix[i, j] = matrix[j, i] = v / narrow
                    matrix = (n * matrix + prior * np.diag(np.square(floors))) / (n + prior)
                    lift = np.sqrt(np.maximum(np.square(floors) / np.diag(matrix), 1))
                    inverse = np.linalg.inv(matrix * np.outer(lift, lift))
                    made.append([inverse[i, j] * (1 if i == j else 2) for i, j in pairs])
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], batch.column("mean"), pa.array(made, pa.list_(pa.float64()))],
                                                 [*names, "_mean", "_inverse"])

        keys = "".join(f"{c} string, " for c in names)
        return sums.mapInArrow(invert, f"{keys}_mean array<double>, _inverse array<double>")

    away = [F.col(f"_x{i}") - F.col("_mean")[i] for i in range(k)]
    distance = sum((F.col("_inverse")[at] * away[i] * away[j] for at, (i, j) in enumerate(pairs)), F.lit(0.0))
    used_rows = base.filter("_used").select(*names, *[f"_x{i}" for i in range(k)])
    middle = used_rows.groupBy(*names).agg(*[F.percentile_approx(f"_x{i}", 0.5, 1000).alias(f"_m{i}") for i in range(k)])
    # The first centre is the median; distances from it are in least deviations.
    scaled = sum((F.pow((F.col(f"_x{i}") - F.col(f"_m{i}")) / floors[i], 2) for i in range(k)), F.lit(0.0))
    measured = used_rows.join(checked_small_side(middle), names).select(*used_rows.columns, scaled.alias("_d"))
    for _ in range(steps):
        bound = measured.groupBy(*names).agg(F.percentile_approx("_d", share, 1000).alias("_bound"))
        chosen = measured.join(checked_small_side(bound), names).filter("_d <= _bound")
        fitted = checked_small_side(parameters(chosen))
        measured = used_rows.join(fitted, names).select(*used_rows.columns, distance.alias("_d"))
    return base.join(fitted, names, "left").select(*[F.col(f"`{c}`") for c in rows.columns], distance.alias("distance"))


def apply_quality_rules(documents: DataFrame, groups: list[str], keep: list[str], text: str = "text",
                        confidence: float = 0.99999) -> DataFrame:
    """``keep`` columns, statistics, ``base_failed``, ``distance`` and ``kept`` of every text.

    The fixed limits ask for 10 words at least and repeated passages in a fifth of them at most.
    Beyond those a text is kept unless its distance passes the chi-square quantile of ``confidence``.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = list(dict.fromkeys([*keep, *groups]))
    rows = saved(text_statistics(documents, text, columns).withColumn("base_failed", failed), "text_statistics")
    features = _features()
    judged = add_robust_distance(rows, groups, features, ~F.col("base_failed"))
    limit = _chi_square(confidence, len(features))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))
