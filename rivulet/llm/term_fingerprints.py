"""Document fingerprints from the terms that matter: I-Match with randomised lexicons.

Very frequent terms say nothing about a document and very rare ones are often noise, so only
terms within a band of inverse document frequency count. A document's distinct terms are
sorted and hashed once for each of several random subsets of the lexicon; a changed term
alters only the subsets that it is in. The share of subsets on which two documents agree
tells how alike they are. Subsets come in four sizes, as a subset says most about texts that
have one or two terms in it: short texts need dense ones, long texts sparse ones. The size
on which two documents agree most counts. A short text may have no term in any subset, so a
hash of all its terms stands at the end.

Terms are hashed into a lexicon of fixed size, whose band is one flag per slot, so it can
be part of the query itself. Everything is built-in column expressions, row by row; only
counting the documents of each slot shuffles, one partial count per slot and task.

Null and empty texts have the fingerprint of no terms. A text with few terms in the band
keeps all its terms instead. Repeated rows have equal fingerprints; an empty table gives no rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20

#: Random subsets of each size. Those of the first size have one term in 4, and each next one a quarter of the one before.
SUBSETS, SIZES = 24, 4

#: Hex digits of each subset's hash in a fingerprint, and of the hash of all terms. No terms: all 0.
DIGITS, ALL_DIGITS = 4, 16

#: A text with fewer terms in the band keeps all its terms.
FEW_TERMS = 8

#: Subsets of one size that two texts must have terms in to be judged by their share alone.
ENOUGH_SUBSETS = 4


def _slots(text: Column) -> Column:
    """The distinct slots of a text's words in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w).bitwiseAND(SLOTS - 1).cast("int")))


def learn_lexicon(documents: DataFrame, text: str = "text", least: float = 0.0005, most: float = 0.05) -> bytes:
    """One flag per slot: whether between ``least`` and ``most`` of all documents have a term there."""
    n = documents.count()
    slots = documents.select(F.explode(_slots(F.col(text))).alias("slot")).groupBy("slot").count()
    band = slots.filter((F.col("count") >= least * n) & (F.col("count") <= most * n)).select("slot").toArrow()
    flags = bytearray(SLOTS)
    for slot in band["slot"].to_pylist():
        flags[slot] = 1
    return bytes(flags)


def _subsets() -> list[list[tuple[int, int]]]:
    """For each size, a mask and the bits that it must leave of a slot, for every subset; the masks of smaller sizes come on top."""
    chance = random.Random(5)
    places = [chance.sample(range(SLOTS.bit_length() - 1), 2 * SIZES) for _ in range(SUBSETS)]
    masks = [[1 << own[2 * size] | 1 << own[2 * size + 1] for own in places] for size in range(SIZES)]
    return [[(mask, chance.getrandbits(20) & mask) for mask in row] for row in masks]


def _chosen(mask: int, bits: int) -> Callable[[Column], Column]:
    return lambda slot: slot.bitwiseAND(mask) == bits


def _digits(subsets: list[str]) -> Column:
    """``DIGITS`` hex digits for the terms of each of four subsets."""
    number = F.lit(0).cast("long")
    for name in subsets:
        own = F.when(F.size(name) > 0, F.xxhash64(name).bitwiseAND((1 << 4 * DIGITS) - 1)).otherwise(F.lit(0).cast("long"))
        number = F.shiftleft(number, 4 * DIGITS).bitwiseOR(own)
    return F.lpad(F.hex(number), 4 * DIGITS, "0")


def add_term_fingerprint(documents: DataFrame, lexicon: bytes, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add a string of ``DIGITS`` hex digits for each subset, all 0 where the text has no term in it, and ``ALL_DIGITS`` for all terms."""
    flags = F.lit(bytearray(lexicon))
    # Each column is used more than once by the next, so each is a step of its own.
    made = (documents.withColumn("_slots", _slots(F.col(text)))
            .withColumn("_band", F.filter("_slots", lambda s: F.substring(flags, s + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))))
            .withColumn("_terms", F.sort_array(F.when(F.size("_band") >= FEW_TERMS, F.col("_band")).otherwise(F.col("_slots")))))
    larger, parts = ["_terms"] * SUBSETS, []
    for size, subsets in enumerate(_subsets()):
        names = [f"_subset_{size}_{k}" for k in range(SUBSETS)]
        made = made.withColumns({new: F.filter(old, _chosen(*subset)) for new, old, subset in zip(names, larger, subsets, strict=True)})
        parts += [_digits(names[k:k + 4]) for k in range(0, SUBSETS, 4)]
        larger = names
    parts.append(F.when(F.size("_terms") > 0, F.lpad(F.hex(F.xxhash64("_terms")), ALL_DIGITS, "0")).otherwise("0" * ALL_DIGITS))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != name.lower()]
    return made.select(*kept, F.lower(F.concat(*parts)).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are (0 to 1): the share of subsets on which both agree, for the size where it is largest.

    Subsets in which neither has terms do not count. Where fewer than ``ENOUGH_SUBSETS`` are
    left, the share is of that many, so that one chance match says little. Equal fingerprints: 1.
    """
    none = "0" * DIGITS

    def compare(x: Column, y: Column) -> Column:
        """2 where both subsets have the same terms, 1 where they differ, 0 where both are empty."""
        return F.when(x != y, 1).when(x != none, 2).otherwise(0)

    def largest_share(found: Column) -> Column:
        shares = []
        for size in range(SIZES):
            own = F.slice(found, size * SUBSETS + 1, SUBSETS)
            shares.append(F.size(F.filter(own, lambda x: x == 2)) / F.greatest(F.size(F.filter(own, lambda x: x > 0)), F.lit(ENOUGH_SUBSETS)))
        return F.greatest(*shares)

    # One comparison in an array of its own, so that it is made once and not for each size.
    found = F.array(F.zip_with(_parts(a), _parts(b), compare))
    return F.when(a == b, 1.0).otherwise(F.element_at(F.transform(found, largest_share), 1))


def _parts(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{DIGITS}}}"), F.lit(0))
