"""Near-duplicate texts: SimHash fingerprints joined through vantage-point trees.

**Fingerprint.** A text is the list of its runs of words, each hashed to 64 bits; a bit of
the fingerprint is set if it is set in more than half of those hashes. Similar texts get
fingerprints that differ in few bits.

**Join.** Pairs within ``max_bits`` are found by trees that partition the fingerprints by
Hamming distance. On whole fingerprints such a tree hardly prunes: unrelated ones lie 32
bits apart, give or take 4, so the triangle bound lets nearly every branch through. The
top of each tree therefore measures distance on some blocks of bits only. Cut into
``max_bits + m`` blocks, two fingerprints within ``max_bits`` agree on at least ``m`` of
them, that is, they are at distance 0 there and so equally far from every vantage point:
one tree for every choice of ``m`` blocks, with leaves that no such pair straddles. Those
leaves are the shards of the join. Within a shard, whole fingerprints are sorted by their
distance from a vantage point, and a query visits only the ring that the triangle bound
leaves, wherever it overlaps. Every pair found is checked on all 64 bits.

**Groups.** A shard returns links that span its groups (one less than a group's members),
never all pairs; groups over all shards come from the star algorithm on those links.

Null and empty texts have fingerprint 0 and are linked like any other. Exact copies share
one fingerprint, so however many there are, they enter the join as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_columns import Words, map_texts, saved

#: Fingerprints that a shard holds on average, at most, before trees look at more blocks.
SHARD = 1000


def add_fingerprints(documents: DataFrame, words: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a long) of each text's runs of ``words`` words, repeats included.

    A text with fewer words is one run. Hashes are XXH64 with seed 42 of the lower-cased
    words joined by single blanks.
    """
    def make():
        def step(part: pa.RecordBatch) -> dict:
            found = Words(part.column("_text"))
            sizes = found.ends - found.starts + 1  # with a blank after each word
            begins = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
            source = np.minimum(place + np.repeat(found.starts, sizes), max(len(found.data) - 1, 0))
            plain = np.where(place == np.repeat(sizes, sizes) - 1, np.uint8(32), found.data[source]).tobytes()
            runs = np.where(found.counts > 0, np.maximum(found.counts - words + 1, 1), 0)
            first = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(found.bounds[:-1], runs)
            last = np.minimum(first + words, np.repeat(found.bounds[1:], runs)) - 1
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(plain[a:b], 42) for a, b in zip(
                begins[first].tolist(), (begins[last] + sizes[last] - 1).tolist(), strict=True)), np.uint64, len(first))
            prints = np.zeros(len(runs), np.uint64)
            some = np.flatnonzero(runs)
            if len(some):
                begin = (np.cumsum(runs) - runs)[some]
                for bit in range(64):  # one bit of all hashes at a time, which keeps arrays small
                    ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32), begin)
                    prints[some] |= (2 * ones > runs[some]).astype(np.uint64) << np.uint64(bit)
            return {"fingerprint": prints.view(np.int64)}
        return step

    return map_texts(documents, make, "fingerprint long", text, keep)


def _spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between places of ``codes`` that join all within ``max_bits`` of each other, without a cycle.

    The codes are sorted by distance from the first of them, the vantage point. Each code
    queries the ring that can hold neighbours, among those not reached yet.
    """
    away = np.bitwise_count(codes ^ codes[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    codes, away = codes[order], away[order]
    left = np.ones(len(codes), bool)
    links = []
    for seed in range(len(codes)):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            low, high = np.searchsorted(away, (away[at] - max_bits, away[at] + max_bits + 1))
            ring = low + np.flatnonzero(left[low:high])
            near = ring[np.bitwise_count(codes[ring] ^ codes[at]) <= max_bits]
            if len(near):
                left[near] = False
                links.append((np.full(len(near), order[at]), order[near]))
                reached.extend(near.tolist())
    return links


def near_links(codes: np.ndarray, shards: np.ndarray, max_bits: int, small: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links within shards (``shards`` is sorted). Small shards are compared all at once, in steps of their length."""
    n = len(codes)
    starts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))) if n else np.zeros(0, int)
    sizes = np.diff(np.append(starts, n))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    to_end = np.repeat(starts + sizes, sizes) - np.arange(n)
    at = np.flatnonzero(np.repeat(sizes <= small, sizes))
    for step in range(1, small):
        at = at[to_end[at] > step]
        if not len(at):
            break
        near = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    for k in np.flatnonzero(sizes > small):
        for a, b in _spanning_links(codes[starts[k]:starts[k] + sizes[k]], max_bits):
            left.append(a + starts[k])
            right.append(b + starts[k])
    return np.concatenate(left), np.concatenate(right)


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between members of ``prints`` (distinct ``fingerprint``, ``member``) that span all groups."""
    n, blocks = prints.count(), max_bits + 1
    while n > SHARD * 2 ** (64 * (blocks - max_bits) // blocks) and blocks < 2 * max_bits + 1:
        blocks += 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    shards = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("tree", "leaf"),
        "fingerprint", "member")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            columns = {n: batch.column(n).to_numpy() for n in ("tree", "leaf", "fingerprint", "member")}
            if not batch.num_rows:
                continue
            if kept:
                columns = {n: np.concatenate((kept[n], c)) for n, c in columns.items()}
            same = (columns["tree"] == columns["tree"][-1]) & (columns["leaf"] == columns["leaf"][-1])
            whole = int(len(same) - same.sum())  # the last shard may go on in the next batch
            yield found({n: c[:whole] for n, c in columns.items()})
            kept = {n: c[whole:] for n, c in columns.items()}
        if kept:
            yield found(kept)

    def found(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        tree, leaf = columns["tree"], columns["leaf"]
        new = np.ones(len(tree), np.int64)
        new[1:] = (tree[1:] != tree[:-1]) | (leaf[1:] != leaf[:-1])
        a, b = near_links(columns["fingerprint"].view(np.uint64), np.cumsum(new), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(columns["member"][a]), pa.array(columns["member"][b])], ["a", "b"])

    return (shards.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf")
            .mapInArrow(run, "a long, b long").distinct())


def groups_of_links(links: DataFrame) -> DataFrame:
    """Each linked ``member`` (but the smallest of its group) with that smallest one as ``first``.

    Large-star and small-star steps take turns until nothing changes: they hang every
    member's larger, then smaller, neighbours onto the least one near it. Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("first"))
        before = mark
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least.select("a", F.col("m"))).distinct(), "links")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", words: int = 4, max_bits: int = 4,
                          text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``group`` of every row: the smallest key that links lead to, itself included.

    ``key`` is a whole number. Rows without a key have no group (null) and lead nowhere.
    """
    prints = saved(add_fingerprints(documents, words, text, [key]), "fingerprints")
    distinct = saved(prints.filter(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(F.col(key).cast("long")).alias("member")), "distinct_fingerprints")
    groups = groups_of_links(link_fingerprints(distinct, max_bits))
    firsts = distinct.join(groups, "member", "left").select("fingerprint", F.coalesce("first", "member").alias("group"))
    return prints.join(firsts, "fingerprint", "left").select(
        key, "fingerprint", F.when(F.col(key).isNotNull(), F.col("group")).alias("group"))
