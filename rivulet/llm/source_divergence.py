"""Compare the vocabulary of every source with the other sources and the whole of its language.

Copies of a text would be tokenized again for every source that carries it. So identical
texts of a language are first collapsed to one, with the number of copies in each source;
its terms are counted once and added to every source by that number. Texts without copies
are counted where they are: only hashes tell them apart, and no text is moved. Of all pairs of sources
and terms only those that occur are then evaluated: what absent terms add to the distance of
two sources follows from the number of kept terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.phrases import bit_table, is_frequent
from rivulet.llm.text_columns import Words, flat_map_texts, mix, release_memory, saved, sum_by
from rivulet.operators.joins import checked_small_side

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True

#: Pairs of sources that are evaluated at once.
PAIRS = 1 << 20


def collapse_copies(texts: DataFrame) -> DataFrame:
    """One row per different text of a language, with its sources and the number of copies in each."""
    same = ["lang", "_hash_a", "_hash_b"]
    hashed = texts.withColumns({"_hash_a": F.xxhash64("text"), "_hash_b": F.xxhash64(F.lit(1), "text")})
    copies = (hashed.groupBy(*same, "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*same).agg(F.collect_list("source").alias("sources"), F.collect_list("n").alias("copies")))
    return hashed.select(*same, "text").dropDuplicates(same).join(copies, same).select("lang", "sources", "copies", "text")


def _count_terms(part: pa.RecordBatch) -> pa.RecordBatch:
    """Documents and occurrences of every term in every source of a part of the collapsed texts."""
    words = Words(part.column(part.num_columns - 1), IN_TERM)
    hashes = words.hashes()
    # Terms of each text, and how often each occurs in it.
    _, first, times = np.unique(mix(hashes + words.rows.astype(np.uint64) * np.uint64(3)), return_index=True, return_counts=True)
    rows = words.rows[first]

    lang, sources, copies = (part.column(part.schema.get_field_index(c)) for c in ("lang", "sources", "copies"))
    starts = np.concatenate(([0], np.cumsum(sources.value_lengths().to_numpy())))
    n_sources = np.diff(starts)[rows]
    entry = np.repeat(np.arange(len(first)), n_sources)
    place = np.arange(len(entry)) - np.repeat(np.cumsum(n_sources) - n_sources, n_sources) + starts[rows][entry]
    source = sources.flatten().dictionary_encode()
    weight = copies.flatten().to_numpy()[place]

    codes = lang.dictionary_encode().indices.to_numpy()[rows][entry] * len(source.dictionary) + source.indices.to_numpy()[place]
    keys = mix(hashes[first][entry] + codes.astype(np.uint64) * np.uint64(3))
    order = np.argsort(keys)
    start = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]])) if len(order) else order
    documents, count = ((np.add.reduceat(w[order], start) if len(start) else w) for w in (weight, weight * times[entry]))
    at = order[start]

    word = first[entry[at]]
    sizes = words.ends[word] - words.starts[word]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    letters = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[word] - offsets[:-1], sizes)]
    terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    return pa.RecordBatch.from_arrays([lang.take(pa.array(rows[entry[at]])), sources.flatten().take(pa.array(place[at])), terms,
                                       pa.array(documents), pa.array(count)], ["lang", "source", "term", "documents", "n"])


def term_counts(texts: DataFrame) -> DataFrame:
    """Documents and occurrences of every term per language and source."""
    hashed = texts.withColumn("_hash", F.xxhash64("lang", "text"))
    repeated = hashed.groupBy(F.col("_hash").alias("phrase")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    bits = texts.sparkSession.sparkContext.broadcast(bit_table(repeated))

    def has_copies(part: pa.RecordBatch) -> np.ndarray:
        """True for all texts with copies, and for few others."""
        return is_frequent(bits.value, part.column(part.schema.get_field_index("_hash")).to_numpy().view(np.uint64))

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_copies(batch))).drop_columns("_hash")

    def count_alone(part: pa.RecordBatch) -> pa.RecordBatch:
        return _count_terms(part.filter(pa.array(~has_copies(part))))

    fields = "lang string, source string, term string, documents bigint, n bigint"
    columns = ["lang", "source", "text"]
    collapsed = collapse_copies(hashed.select(*columns, "_hash").mapInArrow(copied, texts.select(*columns).schema))
    alone = hashed.select("lang", F.array("source").alias("sources"), F.array(F.lit(1).cast("long")).alias("copies"), "_hash", "text")
    counts = flat_map_texts(alone, lambda: count_alone, fields, keep=["lang", "sources", "copies", "_hash"]).unionByName(
        flat_map_texts(collapsed, lambda: _count_terms, fields, keep=["lang", "sources", "copies"]))
    return counts.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term among all, in billionths, as a whole number of at least one."""
    n, total, terms = ((F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)") for c in (n, total, terms))
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.when(terms > 0, F.call_function("div", billion * (n + 2), total + 2 * terms))


def distance(p: Column, q: Column) -> Column:
    """How far two shares lie apart: the square of their difference over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By pair of groups: what the terms that both have add to their distance, beyond what each adds alone."""
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        lengths = batch.column("groups").value_lengths().to_numpy()
        groups, p, absent = (batch.column(c).flatten().to_numpy() for c in ("groups", "shares", "absent"))
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        partners = np.repeat(lengths, lengths)
        upto = np.concatenate(([0], np.cumsum(partners)))
        at = 0
        while at < len(groups):
            stop = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS, "right")) - 1)
            one = np.repeat(np.arange(at, stop), partners[at:stop])
            two = starts[one] + np.arange(len(one)) - (upto[one] - upto[at])
            more = apart(p[one], p[two]) - apart(p[one], absent[two]) - apart(absent[one], p[two]) + apart(absent[one], absent[two])
            keys = mix(groups[one].view(np.uint64) * np.uint64(3) + groups[two].view(np.uint64))
            _, first = np.unique(keys, return_index=True)
            _, sums = sum_by(keys, more)
            yield pa.RecordBatch.from_arrays([pa.array(groups[one[first]]), pa.array(groups[two[first]]), pa.array(sums)],
                                             ["group", "other", "value"])
            at = stop
    release_memory()


def audit_sources(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                  min_documents: int = 10, top: int = 10) -> DataFrame:
    """Distance of every source from the others of its language, and the terms that set it apart.

    Terms are runs of letters, with A-Z in lower case; each language keeps those found in at
    least ``min_documents`` of its documents. In part ``pair`` the item is another source and
    the value their distance over all kept terms; in part ``term`` it is one of the ``top`` terms that
    the source uses more than its language does. Values are whole numbers in billionths,
    computed exactly; ``rank`` counts from the largest, and equal ones in order of the item.

    Null texts, languages and sources count as empty. Repeated rows count again, sources
    without terms are compared like others, and an empty table gives no rows.
    """
    names = {"lang": lang, "source": source, "text": text}
    texts = documents.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    counts = saved(term_counts(texts), "term_counts")
    term = Window.partitionBy("lang", "term")
    kept = saved(counts.withColumns({"_documents": F.sum("documents").over(term), "lang_n": F.sum("n").over(term)})
                 .filter(F.col("_documents") >= min_documents).select("lang", "source", "term", "n", "lang_n"), "kept_terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
             .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"]).withColumns({
        "group": F.xxhash64("lang", "source"), "absent": share(F.lit(0), "total", "terms")})
    groups = saved(groups, "source_groups")

    entries = kept.join(checked_small_side(groups), ["lang", "source"]).withColumns({
        "p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (entries.filter(F.col("p") > F.col("q"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= top))

    both = (entries.groupBy("lang", "term").agg(*[F.collect_list(c).alias(name) for c, name in
                                                  (("group", "groups"), ("p", "shares"), ("absent", "absent"))])
            .select("groups", "shares", "absent").mapInArrow(_shared_terms, "group bigint, other bigint, value bigint"))
    # A term that only one of two sources has: equal shares are evaluated once.
    others = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    alone = (entries.groupBy("lang", "group", "absent", "p").agg(F.count(F.lit(1)).alias("times")).join(others, "lang")
             .select("group", "other", (F.col("times") * (distance(F.col("p"), F.col("other_absent"))
                                                          - distance(F.col("absent"), F.col("other_absent")))).alias("value")))
    sums = both.unionByName(alone).unionByName(alone.select(F.col("other").alias("group"), F.col("group").alias("other"), "value"))
    sums = sums.groupBy("group", "other").agg(F.sum("value").alias("more"))
    pairs = groups.join(others, "lang").filter(F.col("source") != F.col("item")).join(sums, ["group", "other"], "left")
    value = F.col("terms") * distance(F.col("absent"), F.col("other_absent")) + F.coalesce("more", F.lit(0))
    pairs = (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(own)))
    return pairs.unionByName(terms)
