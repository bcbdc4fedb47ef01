"""Tokenizing and word counts: batch totals, running counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import _col, split_keep_inner
from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_order_buckets, running_count
from rivulet.operators.windows import duration_ms, time_window_start


def tokenize(df: DataFrame, value: Column | str = "value", keep: tuple[str, ...] = ("line_id",),
             sep: str = " ") -> DataFrame:
    """One row per token of each line: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Splitting keeps case, punctuation and every character other than ``sep``; see
    :func:`rivulet.functions.text.split_keep_inner` for the empty-token rules.
    """
    return df.select(*keep, F.posexplode(split_keep_inner(value, sep)).alias("pos", "word"))


def pairs_with_one(tokens: DataFrame) -> DataFrame:
    """``(word, 1)`` pairs: the tokens with ``n = 1``."""
    return tokens.withColumn("n", F.lit(1))


def word_count(df: DataFrame, value: Column | str = "value", sep: str = " ") -> DataFrame:
    """One row per distinct token with its number of occurrences ``n``.

    Only the words are exploded, and counting is a partial hash aggregate per task
    followed by one shuffle of the partial counts, so a very common word costs no more
    than a rare one.
    """
    words = df.select(F.explode(split_keep_inner(value, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def document_words(docs: DataFrame, text: Column | str = "text", sep: str = " ") -> DataFrame:
    """All tokens of all documents: text split into lines at newlines (a trailing newline
    leaves a final empty line), each line split into words. Both explodes are generated
    code inside one stage (a lambda over the line array would be interpreted)."""
    lines = docs.select(F.explode(F.split(_col(text), "\n", -1)).alias("_line"))
    return lines.select(F.explode(split_keep_inner("_line", sep)).alias("word"))


def document_word_count(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Word counts over a document store (see :func:`document_words`)."""
    return document_words(docs, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(tokens: DataFrame, order: tuple[str, ...] = ("line_id", "pos"),
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``n``: how many tokens equal to ``word`` occur at or before this one in ``order``.

    The leading order column cuts the tokens into ranges so that a frequent word is
    counted by many tasks (see :mod:`rivulet.operators.ordered`). A streaming frame keeps
    each word's count as keyed state instead.
    """
    if tokens.isStreaming:
        from rivulet.streaming import state
        return state.running_word_count(tokens, order, ("line_id", "pos") if "line_id" in tokens.columns else order)
    bucketed, n_buckets = add_order_buckets(tokens, order[0], rows_per_bucket)
    counted = running_count(bucketed, ["word"], list(order), "n", n_buckets)
    return counted.drop("_bucket")


def windowed_word_count(lines: DataFrame, time: str = "arrival_ts", size: str | int = "15 seconds",
                        value: str = "value") -> DataFrame:
    """Word counts per tumbling window of ``time`` (epoch-aligned ``[start, start + size)``)."""
    size_ms = duration_ms(size)
    start = time_window_start(time, size_ms)
    words = lines.select(start.alias("window_start"), F.explode(split_keep_inner(value)).alias("word"))
    counted = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
                          .alias("window_end"), "word", "n")
