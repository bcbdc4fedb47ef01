"""Running aggregates in arrival order that stay parallel when one key is hot.

A running aggregate per key is a window ``partitionBy(key).orderBy(seq)``, which sorts
all rows of a key in one task. When a single key holds a third of the data that task
is the whole job. Instead the rows are cut into contiguous ranges of the order column
(buckets of about ``rows_per_bucket`` rows, cut at quantiles of the order values). For an associative aggregate the value
before a bucket is the aggregate of the earlier buckets' totals, a table with one row
per key and bucket. That carry is unioned in as a leading row of each (key, bucket)
group, so one window over (key, bucket) gives the exact running value with a single
shuffle of the data, and a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
BUCKET = "_bucket"
#: Ranges cut from the whole table at once; more are cut inside these.
COARSE_RANGES = 1000

_AGGREGATES = {"max": F.max, "sum": F.sum, "min": F.min}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_order_buckets(df: DataFrame, order: Column | str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """Add ``_bucket``: contiguous ranges of the numeric ``order`` column holding about
    ``rows_per_bucket`` rows each.

    A count decides whether more than one range is needed; when everything fits one range
    the column is the constant 0. Otherwise ranges are cut at approximate quantiles, whose
    rank is off by a twentieth of a range at most, so neither bursts nor stray values
    unbalance them. Rows with equal order values share a range, however many they are.
    Returns the frame and the number of ranges.
    """
    n = df.select(_col(order)).count()
    if n <= rows_per_bucket:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    value = _col(order).cast("double")
    cuts = _range_cuts(df.select(value.alias("_order_value")), math.ceil(n / rows_per_bucket))
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    return _in_ranges(df.withColumn("_order_value", value), cuts).drop("_order_value"), len(cuts) + 1


def _in_ranges(df: DataFrame, cuts: list[float]) -> DataFrame:
    """Number the ranges between ``cuts`` that the column ``_order_value`` falls in."""
    split = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_order_value", outputCol=BUCKET)
    return split.transform(df).withColumn(BUCKET, F.col(BUCKET).cast("long"))


def _range_cuts(values: DataFrame, ranges: int) -> list[float]:
    """Values that cut ``values`` into about ``ranges`` equal parts.

    One task merges the summaries of all others, so it gets ``COARSE_RANGES`` cuts to find at
    most, whatever the size of the table; each coarse range is then cut by a task of its own.
    """
    def quantiles(parts: int) -> Column:
        shares = F.array(F.lit(0.0), *[F.lit(k / parts) for k in range(1, parts)])
        return F.percentile_approx("_order_value", shares, F.lit(20 * parts))

    coarse = min(ranges, COARSE_RANGES)
    low, *found = values.agg(quantiles(coarse)).first()[0]
    cuts = sorted({c for c in found if c > low})
    fine = math.ceil(ranges / coarse)
    if fine > 1 and cuts:
        inner = _in_ranges(values, cuts).groupBy(BUCKET).agg(quantiles(fine).alias("cuts")).collect()
        cuts = sorted({c for row in inner for c in row.cuts if c > low})
    return cuts


def _window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def running(df: DataFrame, keys: list[str], order: list[Column | str], value: Column, how: str, out: str,
            n_buckets: int, exclusive: bool = False) -> DataFrame:
    """Add ``out``: the ``how`` ("max", "min" or "sum") of ``value`` over the key's rows before
    this one in ``order`` (and this one unless ``exclusive``). Null values are skipped.

    ``df`` must carry ``_bucket`` from :func:`add_order_buckets` on the leading order column.
    An empty ``keys`` list makes one global running value (still split by bucket).
    """
    agg = _AGGREGATES[how]
    upper = -1 if exclusive else Window.currentRow
    group = [*keys, BUCKET]
    if n_buckets <= 1:
        frame = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, agg(value).over(frame))
    totals = df.groupBy(*group).agg(agg(value).alias("_total"))
    before = _window(keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*group, agg("_total").over(before).alias("_v"), F.lit(True).alias("_carry"))
    rows = df.withColumn("_v", value).withColumn("_carry", F.lit(False))
    both = rows.unionByName(carry, allowMissingColumns=True)
    frame = (Window.partitionBy(*group).orderBy(F.col("_carry").desc(), *order)
             .rowsBetween(Window.unboundedPreceding, upper))
    return both.withColumn(out, agg("_v").over(frame)).filter(~F.col("_carry")).drop("_v", "_carry")


def running_count(df: DataFrame, keys: list[str], order: list[Column | str], out: str, n_buckets: int) -> DataFrame:
    """Add ``out``: 1, 2, ... per key in ``order`` (a running count that splits hot keys)."""
    return running(df, keys, order, F.lit(1).cast("long"), "sum", out, n_buckets)
