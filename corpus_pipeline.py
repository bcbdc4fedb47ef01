"""Turn the ``documents`` table into packed training sequences, stage by stage.

Each stage is a function of (spark, documents, folder of tables). Its result is written and
read back before the next one starts, so a lost executor costs a part of one stage. All but
the last return the columns of ``documents``. In order: toxic documents go; those of poor
quality go; one document of each group of near duplicates stays; documents of languages
below their target weight are repeated; all are packed into sequences of token ids.

Rows may have nulls anywhere, repeat, or carry more columns. Rows without a ``doc_id`` are
judged like others but belong to no group of near duplicates; rows with the same ``doc_id``
are documents of their own. An empty table gives empty results.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.mixing import add_memberships, draws, fit_domains, fit_rates
from rivulet.llm.near_duplicates import near_duplicate_groups
from rivulet.llm.packing import pack_documents
from rivulet.llm.quality import fit_margin_model, score_quality
from rivulet.llm.queries import DECISION, LABELLED_DOCUMENTS, labelled_languages, tokenizer_file
from rivulet.llm.text_columns import labelled_sample, saved
from rivulet.llm.toxicity import fit_sentence_model, score_toxicity
from rivulet.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that stages read.
KNOWN = {"doc_id", "text", "lang"}

#: Weight of each language among the packed tokens. No document is dropped for it.
WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without an offending sentence, by a model learned from the labelled ones."""
    labels = read_table(spark, folder, "labels")
    model = fit_sentence_model(labelled_sample(documents, labels, "toxic", LABELLED_DOCUMENTS))
    scored = score_toxicity(documents, model)
    return scored.filter(F.col("toxicity") < DECISION).select(*[f"`{c}`" for c in documents.columns])


def drop_poor(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    labels = read_table(spark, folder, "labels")
    model = fit_margin_model(labelled_sample(documents, labels, "quality", LABELLED_DOCUMENTS))
    return score_quality(documents, model).filter(F.col("quality") >= DECISION).select(*[f"`{c}`" for c in documents.columns])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    key, rows, columns = "doc_id", documents, [f"`{c}`" for c in documents.columns]
    ids = documents.filter("doc_id is not null").select("doc_id")
    if ids.count() != ids.distinct().count():
        # Ids that repeat do not tell rows apart, so rows get numbers in the order of their ids.
        order = ["doc_id", F.xxhash64("text")]
        key, rows = "_row", saved(documents.repartitionByRange(*order).sortWithinPartitions(*order)
                                  .withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = saved(near_duplicate_groups(rows.filter("doc_id is not null"), key, words=4, max_bits=4), "near_duplicates")
    others = groups.filter(F.col("group") != F.col(key)).select(key)
    return rows.join(others, key, "left_anti").select(*columns)


def mix_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated as often as the weights of their likely languages ask for."""
    domains = fit_domains(labelled_languages(documents, read_table(spark, folder, "labels")), "lang")
    members = saved(add_memberships(documents, domains, keep=[]), "memberships")
    rates = fit_rates(members, domains, WEIGHTS, floor=1.0)
    rated = add_memberships(documents, domains, rates=rates)
    times = F.explode(F.sequence(F.lit(1), F.greatest(draws("doc_id"), F.lit(1))))
    return rated.withColumn("_time", times).select(*[f"`{c}`" for c in documents.columns])


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 token ids."""
    return pack_documents(documents, tokenizer_file())


def keeping_columns(stage: Stage) -> Stage:
    """The stage with neutral names for columns that it does not know, as they could be named like its own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        neutral = [name if name in KNOWN else f"column_{k}" for k, name in enumerate(documents.columns)]
        return stage(spark, documents.toDF(*neutral), folder).toDF(*documents.columns)
    return run_stage


STAGES = [
    ("toxicity", keeping_columns(drop_toxic)),
    ("quality classifier", keeping_columns(drop_poor)),
    ("near duplicates", keeping_columns(drop_near_duplicates)),
    ("mixing", keeping_columns(mix_languages)),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), f"pipeline_{name.replace(' ', '_')}")
    return documents
