"""Shared pieces of the expected-result SQL (DuckDB dialect)."""


def tokens_sql(v: str, sep: str = " ") -> str:
    """List of tokens of ``v`` split at ``sep`` with trailing separators dropped first."""
    return (f"(CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({v}, '{sep}'), '{sep}') END)")


def parsed_sql(table: str, value: str, keep: str, with_error: bool = False) -> str:
    """Query giving ``keep`` columns plus valid, id, ts_ms, temperature (and error) per line."""
    error = """,
       CASE WHEN line_null THEN 'null value'
            WHEN nf < 3 THEN 'expected 3 fields, found ' || nf
            WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'timestamp is not an integer'
            WHEN try_cast(f2 AS BIGINT) IS NULL THEN 'timestamp out of 64-bit range'
            WHEN NOT valid THEN 'temperature is not a number' END AS error""" if with_error else ""
    return f"""
SELECT {keep}, valid,
       CASE WHEN valid THEN f1 END AS id,
       CASE WHEN valid THEN try_cast(f2 AS BIGINT) END AS ts_ms,
       CASE WHEN valid THEN cast(f3 AS DOUBLE) END AS temperature{error}
FROM (
  SELECT *, coalesce(nf >= 3 AND regexp_full_match(f2, '[+-]?[0-9]+') AND try_cast(f2 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f3, '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)'),
           false) AS valid
  FROM (
    SELECT *, len(fs) AS nf, fs[1] AS f1, fs[2] AS f2,
           regexp_replace(fs[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
    FROM (SELECT {keep}, {value} IS NULL AS line_null, {tokens_sql(value, ',')} AS fs FROM {table}) s1
  ) s2
) s3"""


def window_start_sql(ms: str, size_ms: int = 15000) -> str:
    return f"({ms} - ((({ms}) % {size_ms}) + {size_ms}) % {size_ms})"


def status_sql(source: str, size_ms: int = 15000, bound_ms: int = 2, lateness_ms: int = 30000,
               order: str = "seq", columns: str = "seq, id, ts_ms, temperature") -> str:
    """Rows of ``source`` with a ts_ms, with ws (window start ms), wm and status."""
    ws = window_start_sql("ts_ms", size_ms)
    return f"""
SELECT *, CASE WHEN wm IS NULL OR wm < ws + {size_ms - 1} THEN 'on_time'
               WHEN wm < ws + {size_ms - 1 + lateness_ms} THEN 'late_allowed'
               ELSE 'too_late' END AS status
FROM (
  SELECT {columns}, {ws} AS ws,
         max(ts_ms) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {bound_ms + 1} AS wm
  FROM ({source}) src WHERE ts_ms IS NOT NULL
) w"""
