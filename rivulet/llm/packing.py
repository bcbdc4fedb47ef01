"""Packing documents into fixed windows, each filled with texts that are lexically close.

Documents become token ids. Whole windows of a long document stand alone; what remains of
every document (less than a window) is dealt at random over shards of bounded size. Each
shard is an inverted index with BM25 weights, whose term statistics are those of the whole
corpus. A document that is not placed yet seeds a window; the index ranks the unused others
by their score for its terms, and they fill the window in that order. The one that crosses
the end is cut there, and its rest seeds the next window, so windows have no gaps. A shard's
last tokens fill windows of falling powers of two, which need no padding either.

Null and empty texts are one end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_columns import free_caches, map_texts, release_memory, saved, sum_by
from rivulet.llm.tokens import worker_tokens

#: Documents of a shard, about.
SHARD = 1024

#: Sequences that one document fills alone are numbered from here.
ALONE = 1 << 62

K1, B = 1.2, 0.75


def _ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of 32-bit numbers, and where each row's begin (with the end of the last)."""
    if not len(column):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    wide = 8 if pa.types.is_large_binary(column.type) else 4
    begins = np.frombuffer(column.buffers()[1], f"<i{wide}")[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[begins[0]:begins[-1]].view("<u4").astype(np.int64), (begins - begins[0]) // 4


def _postings(ids: np.ndarray, begins: np.ndarray, idf: np.ndarray, mean: float) -> tuple[np.ndarray, ...]:
    """The inverted index: where each term begins, and the documents and weights of all; and each document's terms."""
    n, terms = len(begins) - 1, len(idf)
    pairs = np.repeat(np.arange(n) * terms, np.diff(begins))
    pairs += ids
    pairs, times = sum_by(pairs[(idf > 0)[ids]])
    row, term = pairs // terms, pairs % terms
    weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * np.diff(begins)[row] / mean))
    order = np.argsort(term, kind="stable")
    return np.searchsorted(term[order], np.arange(terms + 1)), row[order], weight[order], np.searchsorted(row, np.arange(n + 1)), term


def pack_shard(ids: np.ndarray, begins: np.ndarray, idf: np.ndarray, mean: float, window: int) -> np.ndarray:
    """Rows of (document, start, length, sequence, offset) that place every id of a shard once."""
    heads, members, weights, own, terms = _postings(ids, begins, idf, mean)
    sizes = np.diff(begins)
    unused = np.ones(len(sizes), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    left, sequence, offset = int(sizes.sum()), 0, 0
    size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    following = iter(range(len(sizes)))
    carried = None
    while left:
        seed, start = carried or (next(k for k in following if unused[k]), 0)
        unused[seed] = False
        queue, carried = [seed], None
        if sizes[seed] - start < size - offset:
            query = terms[own[seed]:own[seed + 1]]
            lengths = heads[query + 1] - heads[query]
            at = np.arange(int(lengths.sum())) + np.repeat(heads[query] - np.cumsum(lengths) + lengths, lengths)
            score = np.bincount(members[at], weights[at], len(sizes))
            free = np.flatnonzero(unused)
            queue += free[np.argsort(-score[free], kind="stable")].tolist()
        for document in queue:
            unused[document] = False
            length = min(int(sizes[document]) - start, size - offset)
            pieces.append((document, start, length, sequence, offset))
            offset, left = offset + length, left - length
            if offset == size:
                if start + length < sizes[document]:
                    carried = (document, start + length)
                sequence, offset = sequence + 1, 0
                size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
                break
            start = 0
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = 4096,
                   end: int = 2) -> DataFrame:
    """Pieces of documents with their place: ``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a tokenizer file on every executor. ``ids`` are little-endian
    32-bit numbers. ``end`` closes every document. Sequences hold ``window`` ids or a smaller power of two.
    """
    def encode():
        tokens = worker_tokens(tokenizer)

        def step(part: pa.RecordBatch) -> dict:
            ids, begins = tokens.encode(part.column("_text"), end)
            offsets = pa.py_buffer((begins * 4).astype(np.int32))
            return {"_ids": pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
                    "doc_tokens": np.diff(begins)}
        return step

    encoded = saved(map_texts(documents, encode, "_ids binary, doc_tokens long", text, [key], caches=True), "token_ids")
    n, total = encoded.agg(F.count(F.lit(1)), F.sum("doc_tokens")).first()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        found = np.zeros(0, np.int64)  # by term, which the tokenizer's vocabulary bounds
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                ids, begins = _ids_of(batch.column(0).slice(at, 128))
                occurs = np.zeros((len(begins) - 1, max(len(found), int(ids.max(initial=-1)) + 1)), np.uint8)
                occurs[np.repeat(np.arange(len(begins) - 1), np.diff(begins)), ids] = 1
                more = np.add.reduce(occurs, axis=0, dtype=np.uint8).astype(np.int64)
                more[:len(found)] += found
                found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "n"])

    # One row per entry of the tokenizer's vocabulary at most, however large the corpus.
    found = encoded.select("_ids").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, times = found["term"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(float)
    idf = np.zeros(int(terms.max(initial=0)) + 1)
    idf[terms] = np.maximum(np.log((n - times + 0.5) / (times + 0.5)), 0)
    shared = documents.sparkSession.sparkContext.broadcast((idf, (total or 1) / max(n, 1)))

    alone = encoded.filter(F.col("doc_tokens") >= window).select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"doc_tokens div {window} - 1"))).alias("_k"), "_ids", "doc_tokens").select(
        key, (F.col("_k") * window).alias("start"), F.expr(f"substring(_ids, cast(_k * {4 * window} + 1 as int), {4 * window})").alias("ids"),
        "doc_tokens", (F.monotonically_increasing_id() + F.lit(ALONE)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    columns, shards = alone.columns, -(-n // SHARD) or 1
    rest = encoded.filter(F.col("doc_tokens") % window > 0).select(
        key, F.expr(f"doc_tokens - doc_tokens % {window}").alias("_from"), "doc_tokens",
        F.expr(f"substring(_ids, cast(4 * (doc_tokens - doc_tokens % {window}) + 1 as int))").alias("_ids"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("_shard"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, begins = _ids_of(table["_ids"].combine_chunks())
        document, start, length, sequence, offset = pack_shard(ids, begins, *shared.value, window).T
        data, at = ids.astype("<u4").tobytes(), begins[document] + start
        rows = table.drop_columns("_ids").take(pa.array(document))
        release_memory()
        return pa.table([
            rows[key], pa.array(rows["_from"].to_numpy() + start),
            pa.array([data[4 * a:4 * (a + k)] for a, k in zip(at.tolist(), length.tolist(), strict=True)], pa.binary()),
            rows["doc_tokens"], pa.array((table["_shard"][0].as_py() << 32) + sequence), pa.array(offset)], names=columns)

    return alone.unionByName(rest.groupBy("_shard").applyInArrow(pack, alone.schema))
