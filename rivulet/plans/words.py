"""Word-count jobs over documents, text lines and their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_keep_inner
from rivulet.operators import words
from rivulet.operators.custom import flat_map
from rivulet.plans.sql_parts import tokens_sql
from rivulet.session import run_dir
from rivulet.sources.tables import read_table


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the document store: documents split into lines, lines into words."""
    return words.document_word_count(read_table(spark, folder, "documents", spread=True))


DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({tokens_sql('line')}) AS word
      FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL) l) t
GROUP BY word"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over all text lines (every line counts, repeats too)."""
    return words.word_count(read_table(spark, folder, "text_lines", spread=True))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({tokens_sql('value')}) AS word FROM text_lines) t
GROUP BY word"""

TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT line_id, {tokens_sql('value')} AS toks FROM text_lines) t"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, 1)`` per token of every text line, with its line and position."""
    return words.pairs_with_one(words.tokenize(read_table(spark, folder, "text_lines", spread=True)))


TOKENIZE_WORDS_SQL = f"SELECT line_id, pos, word, 1 AS n FROM ({TOKENS_SQL}) t"


def _split_words_with_one(line: str | None):
    """The example user function of :func:`udtf_flat_map`: (word, 1) per token."""
    if line is None:
        return []
    if line == "":
        return [("", 1)]
    stripped = line.rstrip(" ")
    if stripped == "":
        return []
    return [(w, 1) for w in stripped.split(" ")]


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user's Python flat-map function applied to every text line (one row per output)."""
    lines = read_table(spark, folder, "text_lines", spread=True)
    return flat_map(lines, _split_words_with_one, "value", "word string, one int", keep=("line_id",))


UDTF_FLAT_MAP_SQL = f"SELECT line_id, pos, word, 1 AS one FROM ({TOKENS_SQL}) t"


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word, one row per token in (line_id, pos) order."""
    tokens = words.tokenize(read_table(spark, folder, "text_lines", spread=True))
    return words.running_word_count(tokens).select("line_id", "pos", "word", "n")


RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ({TOKENS_SQL}) t"""


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 15-second window of line arrival time."""
    return words.windowed_word_count(read_table(spark, folder, "text_lines", spread=True))


WINDOWED_WORD_COUNT_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, word, count(*) AS n
FROM (SELECT epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 15000000) + 15000000) % 15000000 AS ws,
             unnest({tokens_sql('value')}) AS word FROM text_lines) t
GROUP BY ws, word"""


def word_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For every word, the files and lines in which it occurs. The index is a table sorted by word,
    so looking one up reads only the parts of ``out`` that can hold it."""
    out = out or run_dir(spark, "word_index")
    tokens = words.tokenize(read_table(spark, folder, "text_lines", spread=True), keep=("file_name", "line_no"))
    index = tokens.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(out)
    return spark.read.parquet(out)


WORD_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_name, line_no, unnest({tokens_sql('value')}) AS word FROM text_lines) t GROUP BY word, file_name"""
