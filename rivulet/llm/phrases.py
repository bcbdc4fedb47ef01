"""Mine phrases that occur more often than their parts suggest, by set-oriented relational mining.

The occurrences of all frequent phrases of one length form a relation, sorted by piece and
position, with one row per document. Phrases one word longer are found by
joining the relation with itself where two occurrences lie next to each other in a piece
(a merge of sorted positions inside each row, without a shuffle). They are counted by groups,
and only occurrences in frequent groups enter the next relation. No relation leaves its
tasks: only partial counts are shuffled.

The relation of single words is as large as the texts, so it is made from them whenever it is
needed; the later ones are kept as tables.

Most phrases of three and more words are rare, though all their parts are frequent, and the larger
the corpus, the more of them there are. So their occurrences are first counted in slots, by hash. Only
phrases whose slot reaches the least count are then counted one by one.

The semi-join with the frequent groups goes through a table of bits of a fixed size, which
every task holds. A rare phrase that shares a bit with a frequent one stays a little longer
and is then dropped by its own count, so results do not depend on it. Phrases are told apart
by pairs of 64-bit hashes, in which their language takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.text_columns import Words, flat_map_texts, map_texts, mix, parts, release_memory, saved, sum_by

#: Bytes that end a piece of text: . , ; : ! ? and the control characters 10 to 13.
BORDER = np.zeros(256, bool)
BORDER[[46, 44, 59, 58, 33, 63, 10, 11, 12, 13]] = True
#: Bytes of words: all others but space and tab.
IN_WORD = ~BORDER
IN_WORD[[32, 9]] = False

#: Slots of the bit table, as a power of two: 8 MB in every task, however many phrases are frequent.
SLOTS = 26

#: Slots in which occurrences are counted before phrases are, as powers of two: a task's table takes 64 MB at most.
#: They are cut into blocks, which are summed up one by one.
FEWEST_SLOTS, BLOCK = 16, 16

#: Occurrences that are joined and counted at once.
OCCURRENCES = 1 << 19

#: Pairs of words that are counted at once, and the number of groups they are then dealt to, as a power of two.
PAIRS = 1 << 21
GROUPS = 11

RELATION = "steps array<int>, phrases array<bigint>"
PAIR_COUNTS = "left bigint, right bigint, n bigint"


def _language_words(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of a part of the texts, and their hashes within their language."""
    words = Words(part.column(part.num_columns - 1), IN_WORD)
    language = part.column(part.schema.get_field_index("_lang_hash")).to_numpy().view(np.uint64)
    return words, mix(words.hashes() + language[words.rows] * np.uint64(3))


def _count_words(part: pa.RecordBatch) -> pa.RecordBatch:
    words, hashes = _language_words(part)
    found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    sizes = words.ends[first] - words.starts[first]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    letters = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[first] - offsets[:-1], sizes)]
    texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    lang = part.column(part.schema.get_field_index("_lang")).take(pa.array(words.rows[first]))
    return pa.RecordBatch.from_arrays([lang, texts, pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "words", "phrase", "n"])


def _lists(steps: np.ndarray, phrases: np.ndarray, rows: np.ndarray, n_rows: int) -> dict[str, pa.Array]:
    """Occurrences as one list per row."""
    offsets = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32))
    return {"steps": pa.ListArray.from_arrays(offsets, pa.array(steps.astype(np.int32))),
            "phrases": pa.ListArray.from_arrays(offsets, pa.array(phrases.view(np.int64)))}


def _steps(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Distance of every occurrence from the one before; the first of a row stands apart from all others."""
    steps = np.diff(places, prepend=0)
    steps[np.diff(rows, prepend=-1) > 0] = 2
    return steps


def is_frequent(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether the slot of each phrase is set: true for all frequent phrases, and for few others."""
    slots = phrases >> np.uint64(59 - len(bits).bit_length())  # 64 slots in each number
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def bit_table(frequent: DataFrame) -> np.ndarray:
    """Bits of the slots that ``frequent`` phrases fall in. At most ``2 ** (SLOTS - 6)`` numbers reach the driver."""
    slot = F.shiftrightunsigned("phrase", 64 - SLOTS)
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    parts = (frequent.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("at"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    bits = np.zeros(1 << (SLOTS - 6), np.int64)
    bits[parts.column("at").to_numpy()] = parts.column("bits").to_numpy()
    return bits.view(np.uint64)


def _word_pairs(part: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge the frequent words of a part of the texts with themselves one place further (see :func:`_extended`).

    A place is a word's number, and one more for every piece before it.
    """
    words, hashes = _language_words(part)
    borders = np.cumsum(BORDER[words.raw], dtype=np.int32)[words.starts] if len(words.starts) else np.zeros(0, np.int32)
    places = np.arange(len(hashes)) + np.cumsum(np.diff(borders, prepend=0) > 0)
    stay = is_frequent(frequent, hashes)
    left = np.flatnonzero(stay[:-1] & stay[1:] & (np.diff(places) == 1) & (np.diff(words.rows) == 0))
    return hashes[left], hashes[left + 1], pair_hash(hashes[left], hashes[left + 1]), places[left], words.rows[left]


def _gathered(made: Iterator[tuple[np.ndarray, ...]], limit: int) -> Iterator[list[np.ndarray]]:
    """Join the arrays of many parts until they hold ``limit`` values each."""
    held, size = [], 0
    for arrays in made:
        held.append(arrays)
        size += len(arrays[0])
        if size >= limit:
            yield [np.concatenate(same) for same in zip(*held)]
            held, size = [], 0
    if size:
        yield [np.concatenate(same) for same in zip(*held)]


def count_word_pairs(texts: DataFrame, words: Broadcast, min_count: int) -> DataFrame:
    """How often each pair of frequent words occurs, of those found ``min_count`` times or more.

    Nearly all pairs are rare, so counts travel in packed arrays, one for each group of hashes.
    """
    firsts = np.arange(1 << GROUPS, dtype=np.uint64) << np.uint64(64 - GROUPS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_word_pairs(part, words.value)[:3] for batch in batches for part in parts(batch, "_text"))
        for left, right, phrases in _gathered(found, PAIRS):
            at, counts = _distinct(phrases)
            bounds = np.append(np.searchsorted(phrases[at], firsts), len(at))
            packed = [pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(values)])
                      for values in (left[at], right[at], counts)]
            made = pa.RecordBatch.from_arrays([pa.array(np.arange(len(firsts), dtype=np.int32)), *packed], ["part", "left", "right", "n"])
            yield made.filter(pa.array(np.diff(bounds) > 0))
        release_memory()

    def add(packed: pa.Table) -> pa.Table:
        left, right, n = (np.frombuffer(b"".join(packed.column(c).to_pylist()), np.int64) for c in ("left", "right", "n"))
        phrases = pair_hash(left.view(np.uint64), right.view(np.uint64))
        at, _ = _distinct(phrases)
        _, totals = sum_by(phrases, n)
        stay = totals >= min_count
        return pa.table({"left": left[at[stay]], "right": right[at[stay]], "n": totals[stay]})

    counted = texts.select("_lang_hash", "_text").mapInArrow(count, "part int, left binary, right binary, n binary")
    return counted.groupBy("part").applyInArrow(add, PAIR_COUNTS)


def pair_relation(texts: DataFrame, words: Broadcast, frequent: DataFrame) -> DataFrame:
    """Occurrences of the frequent pairs of words."""
    bits = texts.sparkSession.sparkContext.broadcast(bit_table(frequent))

    def make() -> Callable[[pa.RecordBatch], dict]:
        def step(part: pa.RecordBatch) -> dict:
            _, _, phrases, places, rows = _word_pairs(part, words.value)
            stay = np.flatnonzero(is_frequent(bits.value, phrases))
            return _lists(_steps(places[stay], rows[stay]), phrases[stay], rows[stay], part.num_rows)
        return step

    return map_texts(texts, make, RELATION, "_text", keep=["_lang_hash"]).select("steps", "phrases").filter(F.size("phrases") > 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``OCCURRENCES`` occurrences, for bounded memory; a row is never cut."""
    for batch in batches:
        upto = np.concatenate(([0], np.cumsum(batch.column("phrases").value_lengths().to_numpy(), dtype=np.int64)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(upto, upto[start] + OCCURRENCES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _extended(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge a relation with itself one place further: left and right part, phrase, place and row of every pair."""
    steps, phrases = batch.column("steps"), batch.column("phrases")
    hashes = phrases.flatten().to_numpy().view(np.uint64)
    places = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
    rows = np.repeat(np.arange(batch.num_rows), phrases.value_lengths().to_numpy())
    left = np.flatnonzero(np.diff(places) == 1)
    return hashes[left], hashes[left + 1], pair_hash(hashes[left], hashes[left + 1]), places[left], rows[left]


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left) * np.uint64(5) + right)


def _distinct(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each phrase, in order of the phrases, and how often it occurs."""
    order = np.argsort(phrases)
    first = np.flatnonzero(np.diff(phrases[order], prepend=~phrases[order[:1]])) if len(order) else order
    return order[first], np.diff(np.append(first, len(order)))


def slots_for(occurrences: int) -> int:
    """Slots for so many occurrences, as a power of two: about one for every eight, within bounds."""
    return min(max((occurrences // 8).bit_length(), FEWEST_SLOTS), SLOTS)


def full_slots(relation: DataFrame, slots: int, min_count: int) -> np.ndarray:
    """Bits of the slots in which phrases one word longer than those of ``relation`` occur ``min_count`` times in all.

    A task stops counting a slot at ``min_count``, so its table has a fixed size. ``2 ** (slots - 6)`` numbers reach the driver.
    """
    min_count = max(min_count, 1)
    kind = np.min_scalar_type(min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << slots, kind)
        for batch in _slices(batches):
            at, counts = sum_by(_extended(batch)[2] >> np.uint64(64 - slots))
            totals[at] = np.minimum(totals[at] + counts, min_count)
        blocks = totals.reshape(-1, 1 << BLOCK)
        for at in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "totals": pa.array([blocks[at].tobytes()], pa.binary())})
        release_memory()

    def add(tables: pa.Table) -> pa.Table:
        totals = np.zeros(1 << BLOCK, np.int64)
        for table in tables.column("totals"):
            totals += np.frombuffer(table.as_buffer(), kind)
        full = np.packbits(totals >= min_count, bitorder="little").tobytes()
        return pa.table({"block": tables.column("block").slice(0, 1), "full": pa.array([full], pa.binary())})

    found = relation.mapInArrow(count, "block int, totals binary").groupBy("block").applyInArrow(add, "block int, full binary").toArrow()
    bits = np.zeros((1 << (slots - BLOCK), 1 << (BLOCK - 3)), np.uint8)
    for at, full in zip(found.column("block").to_pylist(), found.column("full").to_pylist(), strict=True):
        bits[at] = np.frombuffer(full, np.uint8)
    return bits.reshape(-1).view("<u8")


def count_pairs(relation: DataFrame, slots: int, min_count: int) -> DataFrame:
    """How often each phrase one word longer occurs, named by the phrases it starts and ends with.

    All that occur ``min_count`` times are counted, and few others.
    """
    full = relation.sparkSession.sparkContext.broadcast(full_slots(relation, slots, min_count))

    def likely(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        left, right, phrases, _, _ = _extended(batch)
        stay = is_frequent(full.value, phrases)
        return left[stay], right[stay], phrases[stay]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, phrases in _gathered((likely(batch) for batch in _slices(batches)), PAIRS):
            at, counts = _distinct(phrases)
            yield pa.RecordBatch.from_arrays([pa.array(left[at].view(np.int64)), pa.array(right[at].view(np.int64)),
                                              pa.array(counts)], ["left", "right", "n"])
        release_memory()

    return relation.mapInArrow(run, PAIR_COUNTS).groupBy("left", "right").agg(F.sum("n").alias("n"))


def name_pairs(pairs: DataFrame) -> DataFrame:
    """Add the hash by which longer phrases know each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield batch.append_column("phrase", pa.array(pair_hash(left, right).view(np.int64)))

    return pairs.mapInArrow(run, "left bigint, right bigint, n bigint, phrase bigint")


def next_relation(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of the frequent phrases that are one word longer than those of ``relation``."""
    bits = relation.sparkSession.sparkContext.broadcast(bit_table(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, _, phrases, places, rows = _extended(batch)
            stay = np.flatnonzero(is_frequent(bits.value, phrases))
            made = _lists(_steps(places[stay], rows[stay]), phrases[stay], rows[stay], batch.num_rows)
            yield pa.RecordBatch.from_pydict(made)
        release_memory()

    return relation.mapInArrow(run, RELATION).filter(F.size("phrases") > 1)


def _whole(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def _weakest_cut(size: int) -> Column:
    """The cut with the lowest score, the first of equal ones: score, words before it, and counts of both parts."""
    cuts = []
    for k in range(1, size):
        l, r = F.col("starts")[k - 1], F.col("ends")[size - k - 1]
        score = F.expr("cast(1000 as decimal(5,0))") * _whole(F.col("a"))
        cuts.append(F.struct(F.call_function("div", score * _whole(F.col("n")), _whole(l) * _whole(r)).alias("score"),
                             F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(documents: DataFrame, lang: str = "lang", text: str = "text", longest: int = 5, min_count: int = 100,
                 cover: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most beyond chance.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and A-Z count as lower case.
    Phrases have two to ``longest`` words and occur ``min_count`` times or more (``a``). Their
    score is a thousand times ``a * n / (l * r)``, rounded down, at the cut with the lowest score;
    ``n`` counts all words of the language, ``l`` and ``r`` both parts. A phrase is left out if
    one that contains it occurs at least ``cover`` percent as often.

    Documents without a language form the language ``und``. Null and empty texts have no words,
    repeated rows count again, and an empty table gives no phrases. Other columns are ignored.
    """
    language = F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und"))
    texts = documents.select(language.alias("_lang"), F.xxhash64(language).alias("_lang_hash"), F.col(f"`{text}`").cast("string").alias("_text"))
    words = saved(flat_map_texts(texts, lambda: _count_words, "lang string, words string, phrase bigint, n bigint", "_text",
                                 keep=["_lang", "_lang_hash"]).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a")), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    known = words.filter(F.col("a") >= min_count).select(
        "phrase", "lang", "words", F.col("words").alias("last"), "a", F.array("a").alias("starts"), F.array("a").alias("ends"))
    frequent = documents.sparkSession.sparkContext.broadcast(bit_table(known))

    found, relation = [], None
    for size in range(2, longest + 1):
        if relation is None:
            counts = count_word_pairs(texts, frequent, min_count)
        else:
            occurrences, = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()
            counts = count_pairs(relation, slots_for(occurrences), min_count)
        pairs = saved(name_pairs(counts.filter(F.col("n") >= min_count)), "frequent_phrases")
        if size < longest:
            relation = saved(pair_relation(texts, frequent, pairs) if relation is None else next_relation(relation, pairs), "phrase_occurrences")
        start = known.select(F.col("phrase").alias("left"), "lang", F.col("words").alias("_words"), F.col("starts").alias("_starts"))
        end = known.select(F.col("phrase").alias("right"), F.col("last").alias("_last"), F.col("ends").alias("_ends"))
        covered = (pairs.select(F.col("left").alias("phrase"), "n").unionByName(pairs.select(F.col("right").alias("phrase"), "n"))
                   .groupBy("phrase").agg(F.max("n").alias("_longer")))
        if size > 2:
            found.append(_candidates(known, size - 1, covered, cover))
        known = saved(pairs.join(start, "left").join(end, "right").select(
            "phrase", "lang", F.concat_ws(" ", "_words", "_last").alias("words"), F.col("_last").alias("last"), F.col("n").alias("a"),
            F.concat("_starts", F.array("n")).alias("starts"), F.concat("_ends", F.array("n")).alias("ends")), "known_phrases")
    found.append(_candidates(known, longest, None, cover))

    phrases = found[0]
    for other in found[1:]:
        phrases = phrases.unionByName(other)
    scored = phrases.join(totals, "lang")
    cut = F.coalesce(*[F.when(F.size("starts") == size, _weakest_cut(size)) for size in range(2, longest + 1)])
    scored = scored.select("lang", "words", "a", "n", cut.alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "words"))
    ranked = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), "a", F.col("cut.l").alias("l"),
                         F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def _candidates(known: DataFrame, size: int, covered: DataFrame | None, cover: int) -> DataFrame:
    """Phrases of one length that no longer phrase covers. If any does, one with a single word more does, too."""
    if covered is not None:
        known = (known.join(covered, "phrase", "left")
                 .filter(F.coalesce(100 * F.col("_longer") < cover * F.col("a"), F.lit(True))))
    return known.select("lang", "words", "a", "starts", "ends")
