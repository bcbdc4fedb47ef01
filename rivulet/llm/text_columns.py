"""Whole text columns as flat numpy arrays, and operators that map them row by row.

Texts reach Python as Arrow batches. A batch is cut into parts of about a megabyte of text,
so memory stays bounded however many or long the rows are (a single text is never cut),
and each part is handled with array operations over its bytes instead of a loop over words.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import run_dir, ship_code

ship_code()

PART_BYTES = 1 << 20

#: Name of the module in which a Python worker keeps tables from task to task.
CACHES = "_rivulet_caches"

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at a blank: all but space and the control characters 9 to 13.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words without punctuation: ASCII letters and digits, and all of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row starts (with the end of the last). Null: empty."""
    texts = texts.cast(pa.string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a text column: bytes (as they are, and with A-Z in lower case), and start, end and row of every word."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = True,
                 kinds: np.ndarray | None = None) -> None:
        """``kinds`` gives each byte a number; words are also parted between a byte of kind 1 and one of kind 2."""
        raw, self.offsets = text_bytes(texts)
        self.raw, self.data = raw, LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 1, bool)
        inside[:-1] = word_bytes[raw]
        cut = np.zeros(len(raw) + 1, bool)  # a text ends every word in it
        cut[self.offsets] = True
        if kinds is not None:
            kind = kinds[raw]
            cut[1:-1] |= kind[1:] * kind[:-1] == 2
        before = np.concatenate(([False], inside[:-1])) & ~cut
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside[:-1] & ~(inside & ~cut)[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word (or of its first ``longest`` bytes): its bytes as digits of a number."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        sizes = ends - self.starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        digits = self.data[place + np.repeat(self.starts, sizes)].astype(np.uint64) + np.uint64(1)
        powers = np.full(int(sizes.max()), _BASE, np.uint64)
        return mix(np.add.reduceat(digits * np.cumprod(powers, dtype=np.uint64)[place], first))


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = hashes[:n].copy()
    for k in range(1, size):
        run = run * np.uint64(_BASE) + hashes[k:n + k]
    first = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(run[first]), first


def parts(batch: pa.RecordBatch, text: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _with_texts(df: DataFrame, text: str, kept: list[str]) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """The kept columns and the texts, and a function that puts the texts last, as ``_text``, in a batch of them."""
    columns = [F.col(f"`{c}`") for c in kept]
    if text in kept:  # sent once
        at = kept.index(text)
        columns[at] = columns[at].cast("string").alias(text)
        return df.select(*columns), lambda batch: pa.RecordBatch.from_arrays([*batch.columns, batch.column(at)], [*kept, "_text"])
    return df.select(*columns, F.col(f"`{text}`").cast("string").alias("_text")), lambda batch: batch


def free_caches() -> None:
    """Forget what earlier tasks left in this Python worker, which outlives them."""
    if sys.modules.pop(CACHES, None):
        gc.collect()
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, as the Python worker stays for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library, which keeps it otherwise
    if trim:
        trim(0)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], fields: str,
              text: str = "text", keep: list[str] | None = None, caches: bool = False) -> DataFrame:
    """Add columns computed from whole texts, without a shuffle.

    ``make`` is called once per task and returns a function from a part of a batch, whose
    column ``_text`` holds the texts, to a value array for each of ``fields`` (a schema
    string). ``keep`` names the input columns to return (default: all). An input column
    named like a new one is left out. Python workers outlive a job: unless this one uses
    ``caches``, it frees what others left in ``CACHES``.
    """
    added = T.StructType.fromDDL(fields)
    names = [f.name for f in added]
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in {n.lower() for n in names}]
    source, with_text = _with_texts(df, text, kept)
    schema = T.StructType([*source.schema.fields[:len(kept)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not caches:
            free_caches()
        step = make()
        for batch in batches:
            for part in parts(with_text(batch), "_text"):
                made = step(part)
                new = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n]) for n in names]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], [*kept, *names])
        release_memory()

    return source.mapInArrow(run, schema)


def flat_map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Turn each part of the texts (``_text``, beside the ``keep`` columns) into any number of rows."""
    source, with_text = _with_texts(df, text, keep or [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in parts(with_text(batch), "_text"):
                yield step(part)
        release_memory()

    return source.mapInArrow(run, schema)


def sum_by(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its whole-number weights)."""
    if weights is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        return keys[first], np.diff(np.append(first, len(keys)))
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back: computed once, safe if executors are lost."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int, key: str = "doc_id") -> DataFrame:
    """Texts and labels of at most ``limit`` labelled rows, picked by a hash of their key.

    ``limit`` bounds the label rows, so they are sent to every task instead of shuffling the texts.
    """
    picked = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("_key"), "_key", "label").limit(limit))
    return (documents.select(F.col(key).alias("_key"), "text")
            .join(F.broadcast(picked), "_key").select("_key", "label", "text"))
