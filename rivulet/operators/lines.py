"""Line operators: length, comma fields, prefix filter, and all three as labelled branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_keep_inner, starts_with, utf16_length

DEFAULT_PREFIX = "sensor_1"


def line_length(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each line's length in UTF-16 code units."""
    return df.select(*keep, utf16_length(value).alias("length"))


def split_fields(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",), sep: str = ",") -> DataFrame:
    """One row per ``sep``-separated field: ``pos`` (0-based) and ``field``; no quoting."""
    return df.select(*keep, F.posexplode(split_keep_inner(value, sep)).alias("pos", "field"))


def filter_prefix(df: DataFrame, prefix: str = DEFAULT_PREFIX, value: str = "value") -> DataFrame:
    """Lines that begin with exactly ``prefix`` (case-sensitive, untrimmed)."""
    return df.filter(starts_with(value, prefix))


def line_branches(df: DataFrame, prefix: str = DEFAULT_PREFIX, value: str = "value",
                  order: str = "seq") -> dict[str, DataFrame]:
    """The three branches of one line source, each as ``(branch, seq, pos, item)``:
    ``map`` (length as text), ``flatMap`` (comma fields) and ``filter`` (prefixed lines)."""
    mapped = df.select(F.lit("map").alias("branch"), F.col(order).alias("seq"), F.lit(0).alias("pos"),
                       utf16_length(value).cast("string").alias("item"))
    fields = df.select(F.lit("flatMap").alias("branch"), F.col(order).alias("seq"),
                       F.posexplode(split_keep_inner(value, ",")).alias("pos", "item"))
    kept = filter_prefix(df, prefix, value).select(F.lit("filter").alias("branch"), F.col(order).alias("seq"),
                                                   F.lit(0).alias("pos"), F.col(value).alias("item"))
    return {"map": mapped, "flatMap": fields, "filter": kept}


def labelled_branches(df: DataFrame, prefix: str = DEFAULT_PREFIX, value: str = "value", order: str = "seq") -> DataFrame:
    """The rows of all :func:`line_branches` in one frame, made in one pass over ``df``."""
    def row(branch: str, pos, item):
        return F.struct(F.lit(branch).alias("branch"), pos.alias("pos"), item.alias("item"))

    first = F.lit(0)
    mapped = F.array(row("map", first, utf16_length(value).cast("string")))
    fields = F.transform(split_keep_inner(value, ","), lambda field, pos: row("flatMap", pos, field))
    kept = F.filter(F.array(row("filter", first, F.col(value))), lambda r: starts_with(r["item"], prefix))
    return df.select(F.col(order).alias("seq"), F.inline(F.concat(mapped, fields, kept))).select("branch", "seq", "pos", "item")
