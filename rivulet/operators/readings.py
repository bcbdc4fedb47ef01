"""Turn lines or topic messages into typed readings, and readings back into text records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.readings import parse_stages, render_reading
from rivulet.operators.windows import has_event_time

READING_COLUMNS = ("id", "ts_ms", "temperature")


def parse_lines(df: DataFrame, value: Column | str = "value", keep: tuple[str, ...] = ("seq",),
                on_error: str = "fail") -> DataFrame:
    """Parse ``id,timestamp,temperature`` lines.

    ``on_error``:
      * ``"fail"`` - any malformed line fails the job (the check is a filter, so no
        column pruning can skip it);
      * ``"flag"`` - every line is kept with ``valid`` and ``error`` columns;
      * ``"drop"`` - malformed lines are left out.
    """
    parsed = parse_stages(df, value, keep)
    readings = [*keep, *READING_COLUMNS]
    if on_error == "fail":
        ok = F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed reading line: "), F.col("error"))))
        return parsed.filter(ok).select(*readings)
    if on_error == "flag":
        return parsed.select(*keep, "valid", *READING_COLUMNS, "error")
    if on_error == "drop":
        return parsed.filter(F.col("valid")).select(*readings)
    raise ValueError(f"on_error must be fail, flag or drop, not {on_error!r}")


def flag_event_times(flagged: DataFrame) -> DataFrame:
    """Also flag readings whose time fits no timestamp."""
    beyond = F.when(F.col("valid") & ~has_event_time("ts_ms"), F.lit("timestamp beyond the range of event times"))
    return flagged.withColumn("error", F.coalesce("error", beyond)).withColumn("valid", F.col("error").isNull())


def write_parsed(df: DataFrame, out: str, value: str = "value", keep: tuple[str, ...] = ("seq",),
                 event_time: bool = False) -> DataFrame:
    """Parse every line once into ``out`` and return the valid readings as written there.

    Readings go below ``out/valid=true``; rejected lines, with their text and the reason,
    below ``out/valid=false``. ``event_time`` also rejects times that fit no timestamp.
    """
    flagged = parse_lines(df, value, (*keep, value), on_error="flag")
    if event_time:
        flagged = flag_event_times(flagged)
    flagged = flagged.withColumn(value, F.when(~F.col("valid"), F.col(value)))
    flagged.write.partitionBy("valid").parquet(out)
    written = df.sparkSession.read.schema(flagged.schema).parquet(out)
    return written.filter("valid").select(*keep, *READING_COLUMNS)


def reformat_readings(df: DataFrame, value: Column | str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid lines rendered as ``SensorReading{...}`` text; malformed lines give no row."""
    return parse_lines(df, value, keep, on_error="drop").select(*keep, render_reading().alias("value"))


def decode_messages(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Topic messages with their value decoded as UTF-8 text (null stays null)."""
    return df.select(*keep, F.col("value").cast("string").alias("value"))


def parse_messages(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode and parse sensor messages, flagging (not failing on) those that do not parse."""
    decoded = df.select(*keep, F.col("value").cast("string").alias("_line"))
    return parse_lines(decoded, "_line", keep, on_error="flag")


def to_messages(df: DataFrame, value: Column | str, topic: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows as topic messages without key: ``key`` null, ``value`` UTF-8 bytes, ``topic``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), F.encode(v, "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))
