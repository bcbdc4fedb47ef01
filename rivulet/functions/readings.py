"""Parse ``id,timestamp,temperature`` lines and render readings as text records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import _col, split_keep_inner

# Field 2 must be a signed decimal integer (no blanks, no fraction).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Field 3, after trimming characters <= U+0020: a decimal number with optional sign,
# fraction and exponent, or NaN or Infinity (the forms Double.valueOf accepts in decimal).
DECIMAL_PATTERN = r"\A[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Characters <= U+0020 around field 3 are ignored, as Double.valueOf trims them.
CONTROL_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

READING_TYPE = "struct<valid:boolean,id:string,ts_ms:bigint,temperature:double,error:string>"


def parse_stages(df: DataFrame, line: Column | str, keep: tuple[str, ...] = (), sep: str = ",") -> DataFrame:
    """``keep`` columns plus ``valid``, ``id``, ``ts_ms``, ``temperature`` and ``error`` per line.

    Split at ``sep`` like ``String.split`` (trailing empty fields dropped). A line is valid
    with at least three fields, an integer timestamp that fits 64 bits and a decimal
    temperature; later fields are ignored. Invalid lines get null values and a reason;
    a null line is invalid. Each step is its own projection, so the split and the
    pattern tests run once per line instead of once per branch that reads them.
    """
    fields = df.select(*keep, _col(line).alias("_line"), split_keep_inner(line, sep).alias("_fields"))
    parts = fields.select(*keep, "_line", F.size("_fields").alias("_n"), F.get("_fields", 0).alias("_f1"),
                          F.get("_fields", 1).alias("_f2"),
                          F.regexp_replace(F.get("_fields", 2), CONTROL_TRIM_PATTERN, "").alias("_f3"))
    tests = parts.select(*keep, "_line", "_n", "_f1", F.col("_f2").rlike(INTEGER_PATTERN).alias("_int"),
                         F.col("_f2").try_cast("bigint").alias("_ts"), F.col("_f3").rlike(DECIMAL_PATTERN).alias("_dec"),
                         "_f3")
    error = (F.when(F.col("_line").isNull(), F.lit("null value"))
              .when(F.col("_n") < 3, F.concat(F.lit("expected 3 fields, found "), F.col("_n").cast("string")))
              .when(~F.col("_int"), F.lit("timestamp is not an integer"))
              .when(F.col("_ts").isNull(), F.lit("timestamp out of 64-bit range"))
              .when(~F.col("_dec"), F.lit("temperature is not a number")))
    checked = tests.select(*keep, "_f1", "_ts", "_f3", error.alias("error"))
    valid = F.col("error").isNull()
    # The parsed fields leave through a one-element generator: a later filter on them (such
    # as "valid") cannot be pushed below it, which would copy the whole parse into the filter.
    parsed = F.struct(valid.alias("valid"), F.when(valid, F.col("_f1")).alias("id"),
                      F.when(valid, F.col("_ts")).alias("ts_ms"),
                      F.when(valid, F.col("_f3").cast("double")).alias("temperature"), F.col("error"))
    return checked.select(*keep, F.inline(F.array(parsed)))


def parse_reading(line: Column | str, sep: str = ",") -> Column:
    """Column form of :func:`parse_stages`: ``struct<valid, id, ts_ms, temperature, error>``.

    Convenient inside larger expressions; for whole tables prefer :func:`parse_stages`,
    which evaluates every step once.
    """
    line = _col(line)
    fields = split_keep_inner(line, sep)
    n = F.size(fields)
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    f3 = F.regexp_replace(F.get(fields, 2), CONTROL_TRIM_PATTERN, "")
    ts = F.when(f2.rlike(INTEGER_PATTERN), f2.try_cast("bigint"))
    error = (F.when(line.isNull(), F.lit("null value"))
              .when(n < 3, F.concat(F.lit("expected 3 fields, found "), n.cast("string")))
              .when(~f2.rlike(INTEGER_PATTERN), F.lit("timestamp is not an integer"))
              .when(ts.isNull(), F.lit("timestamp out of 64-bit range"))
              .when(~f3.rlike(DECIMAL_PATTERN), F.lit("temperature is not a number")))
    valid = error.isNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, f1).alias("id"),
        F.when(valid, ts).alias("ts_ms"),
        F.when(valid, f3.cast("double")).alias("temperature"),
        error.alias("error"),
    )


def render_reading(id_col: Column | str = "id", ts_col: Column | str = "ts_ms",
                   temp_col: Column | str = "temperature") -> Column:
    """``SensorReading{id='<id>', timeStamp=<ts>, temperature=<t>}`` with nulls printed as null.

    Spark prints doubles the way the JVM's ``Double.toString`` does (15.0, 1.0E7, 1.0E-4, NaN).
    """
    return F.concat(
        F.lit("SensorReading{id='"), F.coalesce(_col(id_col), F.lit("null")),
        F.lit("', timeStamp="), F.coalesce(_col(ts_col).cast("string"), F.lit("null")),
        F.lit(", temperature="), F.coalesce(_col(temp_col).cast("string"), F.lit("null")),
        F.lit("}"),
    )
