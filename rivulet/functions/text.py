"""String functions with the semantics of the JVM string methods the jobs were written against."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """Java-regex literal for ``sep``."""
    return "\\Q" + sep + "\\E"


def split_keep_inner(c: Column | str, sep: str = " ") -> Column:
    """Split at every ``sep`` the way ``String.split(sep)`` does.

    An empty string gives one empty token. Otherwise trailing separators are dropped
    first; if nothing is left there are no tokens; leading and inner empty tokens stay.
    Spark's own ``split`` keeps trailing empty tokens, hence the explicit strip.
    A null input gives null (no tokens after an explode).
    """
    c = _col(c)
    pattern = _quote(sep)
    # The pattern only runs on strings that end with the separator (few of them).
    stripped = F.when(c.endswith(sep), F.regexp_replace(c, f"(?:{pattern})+\\z", "")).otherwise(c)
    return (F.when(c == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, pattern, -1)))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as the JVM's ``String.length``.

    Spark's ``length`` counts code points, so characters outside the Basic Multilingual
    Plane (emoji) would count 1 instead of 2.
    """
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def starts_with(c: Column | str, prefix: str) -> Column:
    """Exact, case-sensitive prefix test with no trimming or normalisation."""
    return _col(c).startswith(prefix)
