"""Language identification by rank order: which language's favourite n-grams are a text's favourites?

Every language has a profile: its most frequent 1- to 3-grams of characters, in order of
frequency over all its training texts. A text gets the same kind of list, and its distance
to a profile is the sum, over its n-grams, of how many places each is out of its place
there (an n-gram that the profile lacks counts as the whole length of the profile).

N-grams run over letters in lower case; everything between two words counts as one blank.
They are told apart by a 16-bit hash. Texts that are null or have no letter are ``und``
(undetermined) with score 0; equal distances go to the language that sorts first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.text_columns import flat_map_texts, map_texts

BINS = 1 << 16
PLACES = 300


class Profiles(NamedTuple):
    """The languages in order, and each n-gram's place in each profile (``PLACES``: not in it)."""

    languages: list[str]
    places: np.ndarray


def _ngrams(texts: pa.Array) -> list[np.ndarray | None]:
    """The hashed n-grams of each text, with repeats; None where a text has no letter."""
    texts = texts.fill_null("")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ").to_pylist()
    made: list[np.ndarray | None] = []
    for text, has in zip(plain, lettered, strict=True):
        if not has:
            made.append(None)
            continue
        one = np.frombuffer(f" {text.strip()} ".encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(0xC2B2AE3D) + one[2:]
        made.append((np.concatenate((one[1:-1], two, three)) >> np.uint32(16)).astype(np.uint16))
    return made


def _favourites(ngrams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; equally frequent ones by their hash."""
    ordered = np.sort(ngrams, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(first, len(ordered)))
    ranked = np.sort((len(ordered) - counts) * BINS + ordered[first].astype(np.int64))
    return ranked[:PLACES] % BINS


def learn_profiles(documents: DataFrame, language: str = "lang", text: str = "text") -> Profiles:
    """Profiles of all languages that occur, from all rows whose language is not null.

    Tasks send counts per language and n-gram, so neither a text nor a large language meets
    in one place; what reaches the driver is ``PLACES`` rows for each language.
    """
    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            names = part.column(0).to_pylist()
            totals: dict[str, np.ndarray] = {}
            for name, ngrams in zip(names, _ngrams(part.column("_text")), strict=True):
                if ngrams is not None:
                    totals[name] = totals.get(name, 0) + np.bincount(ngrams, minlength=BINS)
            found = {k: np.flatnonzero(v) for k, v in totals.items()}
            return pa.RecordBatch.from_arrays([
                pa.array([k for k, v in found.items() for _ in range(len(v))], pa.string()),
                pa.array(np.concatenate([*found.values(), np.zeros(0, np.int64)]).astype(np.int32)),
                pa.array(np.concatenate([*(totals[k][v] for k, v in found.items()), np.zeros(0, np.int64)]).astype(np.int64)),
            ], ["language", "ngram", "n"])
        return step

    counts = (flat_map_texts(documents.filter(F.col(language).isNotNull()), make, "language string, ngram int, n long",
                             text, [language]).groupBy("language", "ngram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "ngram"))
    rows = counts.withColumn("place", place - 1).filter(F.col("place") < PLACES).select("language", "ngram", "place").collect()
    languages = sorted({r.language for r in rows})
    places = np.full((len(languages), BINS), PLACES, np.int16)
    for r in rows:
        places[languages.index(r.language), r.ngram] = r.place
    return Profiles(languages, places)


def identify_language(documents: DataFrame, profiles: Profiles, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``language`` and ``score``: 1 where a text ranks its n-grams as the profile does, 0 where none is in it."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(profiles))

    def make():
        languages, places = shared.value

        def step(part: pa.RecordBatch) -> dict:
            names, scores = [], []
            for ngrams in _ngrams(part.column("_text")):
                if ngrams is None or not languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                own = _favourites(ngrams)
                there = places[:, own]
                away = np.where(there == PLACES, PLACES, np.abs(there - np.arange(len(own), dtype=np.int16))).sum(1)
                best = int(away.argmin())
                names.append(languages[best])
                scores.append(1 - away[best] / (PLACES * len(own)))
            return {"language": pa.array(names, pa.string()), "score": np.array(scores, float)}
        return step

    return map_texts(documents, make, "language string, score double", text, keep)
