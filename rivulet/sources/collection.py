"""Typed frames from in-memory records (small fixed inputs and tests)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_records(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """A frame with an explicit schema; nothing is inferred from the data."""
    return spark.createDataFrame(list(records), schema)


def integers(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The integers ``first..last`` as ``value int``, generated in parallel."""
    return spark.range(first, last + 1).selectExpr("CAST(id AS INT) AS value")
