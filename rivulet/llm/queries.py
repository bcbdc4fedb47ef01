"""The corpus operators applied to the ``documents`` table, one function of (spark, folder of tables) each.

Models learn from part of the rows only: a document is held out if the CRC-32 of its id,
written as text, leaves a given remainder. Held-out rows are scored like all others, so
their labels measure the model.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language import identify_language, learn_profiles
from rivulet.llm.licences import find_licences
from rivulet.llm.line_runs import drop_shared_lines
from rivulet.llm.mixing import add_memberships, add_rates, draws, fit_domains, fit_rates
from rivulet.llm.near_duplicates import near_duplicate_groups
from rivulet.llm.packing import pack_documents
from rivulet.llm.phrases import mine_phrases
from rivulet.llm.quality import fit_margin_model, score_quality
from rivulet.llm.quality_rules import apply_quality_rules
from rivulet.llm.source_divergence import audit_sources
from rivulet.llm.text_columns import labelled_sample, saved
from rivulet.llm.toxicity import fit_sentence_model, score_toxicity
from rivulet.sources.tables import read_table

#: Most labelled documents that a classifier is fitted on.
LABELLED_DOCUMENTS = 8000
#: Score from which a document counts as toxic, or as of good quality.
DECISION = 0.3

#: Weight of each language in the mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a row is in the given fold of its id's CRC-32."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    profiles = learn_profiles(documents.filter(~held_out(4, 2)))
    found = identify_language(documents, profiles, keep=["doc_id"])
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out(5, 0))
    model = fit_margin_model(labelled_sample(documents, labels, "quality", LABELLED_DOCUMENTS))
    scored = score_quality(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= DECISION).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the offending sentences of every document, learned from labels outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out(4, 2))
    model = fit_sentence_model(labelled_sample(documents, labels, "toxic", LABELLED_DOCUMENTS))
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= DECISION).cast("int").alias("predicted"), "offending")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints that differ in 4 bits at most."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("group").alias("component_id"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether limits and robust outlier detection keep it."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), ["lang", "source"], ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's sentences state."""
    return find_licences(read_table(spark, folder, "documents"), keep=["doc_id"])


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 token ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and languages of the documents that the table of labels covers, ``LABELLED_DOCUMENTS`` at most."""
    covered = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCUMENTS)
    return documents.select("doc_id", "text", "lang").join(F.broadcast(covered), "doc_id")


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to draw each document so that the languages' shares of tokens meet their weights."""
    documents = read_table(spark, folder, "documents")
    domains = fit_domains(labelled_languages(documents, read_table(spark, folder, "labels")), "lang")
    members = saved(add_memberships(documents, domains, keep=["doc_id"]), "memberships")
    rated = add_rates(members, fit_rates(members, domains, LANGUAGE_WEIGHTS))
    return rated.select("doc_id", "tokens", "memberships", "rate", draws("doc_id").alias("draws"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of every document, how many of them other documents keep, and a digest of the rest."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each of them apart."""
    return audit_sources(read_table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, folder, "documents"))
