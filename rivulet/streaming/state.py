"""Per-row running outputs on streams, with one state record per key.

Analytic windows are not allowed on streams, so the emit-every-row operators keep their
running value in Spark's state store with ``applyInPandasWithState``: per micro-batch,
each key's new rows are sorted by the order column, folded with the stored state, and
one output row is emitted per input row. State is checkpointed with the query, so a
restarted query continues exactly where it stopped. Order must never go backwards for a
key between micro-batches; the query fails if it does.

pandas float columns cannot tell null from NaN, so values cross into Python as a
filled number plus ``is null`` and ``is NaN`` flags, and are restored on the way out.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.session import ship_code

ship_code()

NO_SEQ = -(2 ** 63)


def _flags(df: DataFrame, value: str, ts_ms: str | None = None) -> DataFrame:
    out = df.withColumn("_t_null", F.col(value).isNull()).withColumn("_t_nan", F.isnan(F.coalesce(F.col(value), F.lit(0.0))))
    out = out.withColumn("_t", F.coalesce(F.col(value), F.lit(0.0)).cast("double"))
    if ts_ms:
        out = out.withColumn("_ts_null", F.col(ts_ms).isNull()).withColumn("_ts", F.coalesce(F.col(ts_ms), F.lit(0)))
    return out


def _restore_value(value: str = "_t") -> Column:
    return (F.when(F.col("_t_null"), F.lit(None).cast("double"))
             .when(F.col("_t_nan"), F.lit(float("nan")))
             .otherwise(F.col(value)))


def _batch(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def _check_order(key, first: int, last: int) -> None:
    if last != NO_SEQ and first <= last:
        raise ValueError(f"order went backwards for key {key!r}: {first} after {last}")


def _out_schema(stream: DataFrame, key: str) -> str:
    key_type = dict(stream.dtypes)[key]
    return f"seq long, id {key_type}, _ts long, _ts_null boolean, _t double, _t_null boolean, _t_nan boolean"


HOTTEST_STATE = "has boolean, t double, nan boolean, ts long, ts_null boolean, last long"


def _running_best(t: np.ndarray, t_null: np.ndarray, t_nan: np.ndarray, has: bool, best: float,
                  best_nan: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorised running maximum over one key's rows in order, seeded with the state.

    Returns, per row, the index of the row holding the maximum so far (-1 for the state's
    own value), whether any value exists yet, and whether the maximum is NaN. NaN ranks
    above every number and the earliest of equal values stays the maximum.
    """
    n = len(t)
    rows = np.arange(n)
    valid = ~t_null
    is_nan = valid & t_nan
    number = valid & ~t_nan
    if best_nan:
        return np.full(n, -1), np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    x = np.where(number, t, -np.inf)
    start = best if has else -np.inf
    before = np.concatenate(([start], np.maximum(start, np.maximum.accumulate(x))[:-1]))
    seen = has | (np.cumsum(number) > 0)
    seen_before = np.concatenate(([has], seen[:-1]))
    record = number & (~seen_before | (x > before))
    holder = np.maximum.accumulate(np.where(record, rows, -1))
    nan_seen = np.cumsum(is_nan) > 0
    if nan_seen.any():
        first_nan = int(np.argmax(is_nan))
        holder = np.where(nan_seen, first_nan, holder)
    return holder, seen | nan_seen, nan_seen


def _hottest(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = _batch(pdfs, ["seq"])
    has, bt, bnan, bts, bts_null, last = state.get if state.exists else (False, 0.0, False, 0, True, NO_SEQ)
    _check_order(key[0], int(pdf["seq"].iloc[0]), last)
    t = pdf["_t"].to_numpy(dtype=float)
    ts = pdf["_ts"].to_numpy(dtype=np.int64)
    ts_null = pdf["_ts_null"].to_numpy(dtype=bool)
    holder, seen, nan = _running_best(t, pdf["_t_null"].to_numpy(dtype=bool), pdf["_t_nan"].to_numpy(dtype=bool),
                                      has, bt, bnan)
    own = holder >= 0
    pick = np.where(own, holder, 0)
    out = pd.DataFrame({
        "seq": pdf["seq"].to_numpy(dtype=np.int64), "id": key[0],
        "_ts": np.where(own, ts[pick], bts), "_ts_null": np.where(own, ts_null[pick], bts_null) | ~seen,
        "_t": np.where(own, t[pick], bt), "_t_null": ~seen, "_t_nan": nan & seen})
    last_row = out.iloc[-1]
    state.update((bool(seen[-1]), float(last_row["_t"]), bool(nan[-1]), int(last_row["_ts"]),
                  bool(np.where(own, ts_null[pick], bts_null)[-1]), int(pdf["seq"].iloc[-1])))
    yield out


def running_max_by(stream: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                   ts_ms: str = "ts_ms") -> DataFrame:
    """Streaming per-row hottest-so-far (see :func:`rivulet.operators.running.running_max_by`)."""
    prepared = _flags(stream.select(F.col(order).alias("seq"), key, ts_ms, value), value, ts_ms)
    out = prepared.groupBy(key).applyInPandasWithState(_hottest, _out_schema(stream, key), HOTTEST_STATE, "append",
                                                       GroupStateTimeout.NoTimeout)
    return out.select(F.col("seq").alias(order), F.col("id").alias(key),
                      F.when(~F.col("_ts_null"), F.col("_ts")).alias(ts_ms), _restore_value().alias(value))


MAX_LATEST_STATE = "has boolean, t double, nan boolean, last long"


def _max_latest(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = _batch(pdfs, ["seq"])
    has, bt, bnan, last = state.get if state.exists else (False, 0.0, False, NO_SEQ)
    _check_order(key[0], int(pdf["seq"].iloc[0]), last)
    t = pdf["_t"].to_numpy(dtype=float)
    holder, seen, nan = _running_best(t, pdf["_t_null"].to_numpy(dtype=bool), pdf["_t_nan"].to_numpy(dtype=bool),
                                      has, bt, bnan)
    own = holder >= 0
    out = pd.DataFrame({
        "seq": pdf["seq"].to_numpy(dtype=np.int64), "id": key[0],
        "_ts": pdf["_ts"].to_numpy(dtype=np.int64), "_ts_null": pdf["_ts_null"].to_numpy(dtype=bool),
        "_t": np.where(own, t[np.where(own, holder, 0)], bt), "_t_null": ~seen, "_t_nan": nan & seen})
    state.update((bool(seen[-1]), float(out["_t"].iloc[-1]), bool(nan[-1]), int(pdf["seq"].iloc[-1])))
    yield out


def running_max_latest(stream: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                       ts_ms: str = "ts_ms") -> DataFrame:
    """Streaming per-row: own timestamp and the key's maximum value so far."""
    prepared = _flags(stream.select(F.col(order).alias("seq"), key, ts_ms, value), value, ts_ms)
    out = prepared.groupBy(key).applyInPandasWithState(_max_latest, _out_schema(stream, key), MAX_LATEST_STATE,
                                                       "append", GroupStateTimeout.NoTimeout)
    return out.select(F.col("seq").alias(order), F.col("id").alias(key),
                      F.when(~F.col("_ts_null"), F.col("_ts")).alias(ts_ms), _restore_value().alias(value))


COUNT_WINDOW_OUT = "n long, _t double, _t_null boolean, _t_nan boolean"
COUNT_WINDOW_STATE = "n long, recent string, last long"


def _count_window(size: int, slide: int):
    def fold(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(pdfs, ["seq"])
        n, recent, last = state.get if state.exists else (0, "[]", NO_SEQ)
        _check_order(key[0], int(pdf["seq"].iloc[0]), last)
        window = [tuple(v) for v in json.loads(recent)]
        rows = []
        for t, t_null, t_nan in zip(pdf["_t"], pdf["_t_null"], pdf["_t_nan"]):
            n += 1
            window.append((float(t), bool(t_null), bool(t_nan)))
            window = window[-size:]
            if n % slide == 0:
                values = [v for v, is_null, _ in window if not is_null]
                any_nan = any(is_nan for _, is_null, is_nan in window if not is_null)
                mean = sum(values) / len(values) if values and not any_nan else 0.0
                rows.append((key[0], n, mean, not values, any_nan))
        state.update((n, json.dumps(window[-(size - 1):] if size > 1 else []), int(pdf["seq"].iloc[-1])))
        yield pd.DataFrame(rows, columns=["id", "n", "_t", "_t_null", "_t_nan"])
    return fold


def count_window_mean(stream: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                      size: int = 10, slide: int = 2) -> DataFrame:
    """Streaming sliding count window; state is the key's counter and last ``size - 1`` values."""
    prepared = _flags(stream.select(F.col(order).alias("seq"), key, value), value)
    out_schema = f"id {dict(stream.dtypes)[key]}, {COUNT_WINDOW_OUT}"
    out = prepared.groupBy(key).applyInPandasWithState(_count_window(size, slide), out_schema,
                                                       COUNT_WINDOW_STATE, "append", GroupStateTimeout.NoTimeout)
    return out.select(F.col("id").alias(key), "n", _restore_value().alias("avg_temperature"))


WORD_COUNT_STATE = "n long, last_a long, last_b long, last_c long, last_d long"


def _running_count(order: list[str], out_cols: list[str]):
    def fold(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(pdfs, order)
        n, *last = state.get if state.exists else (0, NO_SEQ, NO_SEQ, NO_SEQ, NO_SEQ)
        first = [int(pdf[c].iloc[0]) for c in order] + [NO_SEQ] * (4 - len(order))
        if last[0] != NO_SEQ and tuple(first) <= tuple(last):
            raise ValueError(f"order went backwards for word {key[0]!r}")
        counts = n + np.arange(1, len(pdf) + 1, dtype=np.int64)
        end = [int(pdf[c].iloc[-1]) for c in order] + [NO_SEQ] * (4 - len(order))
        state.update((int(counts[-1]), *end))
        out = pdf[out_cols].copy()
        out["word"] = key[0]
        out["n"] = counts
        yield out
    return fold


def running_word_count(tokens: DataFrame, order: tuple[str, ...] = ("line_id", "pos"),
                       out: tuple[str, ...] = ("line_id", "pos")) -> DataFrame:
    """Streaming running count per word, one row per token. ``order`` holds up to four
    integer columns (a timestamp can be given as epoch microseconds)."""
    cols = list(dict.fromkeys([*order, *out]))
    schema_types = dict(tokens.dtypes)
    out_schema = ", ".join([f"{c} {schema_types[c]}" for c in out] + ["word string", "n long"])
    fold = _running_count(list(order), list(out))
    return (tokens.select(*cols, "word").groupBy("word")
            .applyInPandasWithState(fold, out_schema, WORD_COUNT_STATE, "append", GroupStateTimeout.NoTimeout))


# -- user folds and user aggregates with keyed state -------------------------------------------

#: Rows of a key that a fold turns into Python objects at once.
FOLDED_ROWS = 10_000

_FILL = {"string": "", "bigint": 0, "int": 0, "double": 0.0, "boolean": False}


def _decode_row(rec, fields: dict[str, str]) -> dict:
    row = {}
    for f, t in fields.items():
        if rec[f"_n_{f}"]:
            row[f] = None
        else:
            v = rec[f"_v_{f}"]
            row[f] = float(v) if t == "double" else int(v) if t in ("bigint", "int") else (
                bool(v) if t == "boolean" else v)
    return row


def _out_columns(fields: dict[str, str]) -> tuple[str, list]:
    ddl, restore = [], []
    for f, t in fields.items():
        ddl += [f"_v_{f} {t}", f"_n_{f} boolean"]
        value = F.col(f"_v_{f}")
        if t == "double":
            ddl.append(f"_nan_{f} boolean")
            value = F.when(F.col(f"_nan_{f}"), F.lit(float("nan"))).otherwise(value)
        restore.append(F.when(~F.col(f"_n_{f}"), value).alias(f))
    return ", ".join(ddl), restore


def _encode_out(row: dict, fields: dict[str, str]) -> list:
    out = []
    for f, t in fields.items():
        v = row.get(f)
        out += [_FILL[t] if v is None or (t == "double" and v != v) else v, v is None]
        if t == "double":
            out.append(v is not None and v != v)
    return out


def keyed_reduce(stream: DataFrame, fn, key: str = "id", order: str = "seq",
                 fields: tuple[str, ...] = ("id", "ts_ms", "temperature")) -> DataFrame:
    """Streaming form of :func:`rivulet.operators.custom.keyed_reduce`: the accumulator is
    pickled keyed state, every step is emitted, and order must not go backwards. A key's new
    rows are sorted in memory; :func:`rivulet.streaming.running.user_fold` needs no such room."""
    import pickle
    names = list(dict.fromkeys([order, *fields]))
    src = stream.select(*dict.fromkeys([key, *names]))
    types = dict(src.dtypes)
    prepared = src.select(F.col(key).alias("_key"), *[
        e for f in names for e in (F.coalesce(F.col(f), F.lit(_FILL[types[f]]).cast(types[f])).alias(f"_v_{f}"),
                                    F.col(f).isNull().alias(f"_n_{f}"))])
    out_types = {f: types[f] for f in names}
    out_ddl, restore = _out_columns(out_types)
    names_out = [c.split(" ")[0] for c in out_ddl.split(", ")]

    def fold(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(pdfs, [f"_v_{order}"])
        acc, last = (pickle.loads(state.get[0]), state.get[1]) if state.exists else (None, NO_SEQ)
        _check_order(k[0], int(pdf[f"_v_{order}"].iloc[0]), last)
        for start in range(0, len(pdf), FOLDED_ROWS):
            rows = []
            for rec in pdf.iloc[start:start + FOLDED_ROWS].to_dict("records"):
                row = _decode_row(rec, out_types)
                acc = dict(row) if acc is None else fn(acc, row)
                emitted = {f: (row[f] if f == order else acc.get(f)) for f in names}
                rows.append(_encode_out(emitted, out_types))
            yield pd.DataFrame(rows, columns=names_out)
        state.update((pickle.dumps(acc), int(pdf[f"_v_{order}"].iloc[-1])))

    out = prepared.groupBy("_key").applyInPandasWithState(fold, out_ddl, "acc binary, last long", "append",
                                                          GroupStateTimeout.NoTimeout)
    return out.select(*restore)


def aggregate(stream: DataFrame, key: str, accumulators: dict) -> DataFrame:
    """Streaming form of :func:`rivulet.operators.custom.aggregate`: the accumulators of each
    key are keyed state; after every micro-batch each changed key emits its current results
    (keep the last row per key, as in update mode)."""
    import pickle
    names = list(accumulators)
    inputs = list(dict.fromkeys(accumulators[n][1] for n in names))
    src = stream.select(key, *[c for c in inputs if c != key])
    types = dict(src.dtypes)
    prepared = src.select(F.col(key).alias("_key"), *[
        e for f in inputs for e in (F.coalesce(F.col(f), F.lit(_FILL[types[f]]).cast(types[f])).alias(f"_v_{f}"),
                                    F.col(f).isNull().alias(f"_n_{f}"))])
    in_types = {f: types[f] for f in inputs}
    result_types = {n: accumulators[n][2] for n in names}
    out_ddl, restore = _out_columns(result_types)
    names_out = [c.split(" ")[0] for c in out_ddl.split(", ")]
    key_type = types[key]

    def fold(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        accs = pickle.loads(state.get[0]) if state.exists else [accumulators[n][0].create() for n in names]
        for pdf in pdfs:
            for rec in pdf.to_dict("records"):
                row = _decode_row(rec, in_types)
                accs = [accumulators[n][0].add(a, row[accumulators[n][1]]) for n, a in zip(names, accs)]
        state.update((pickle.dumps(accs),))
        results = {n: accumulators[n][0].result(a) for n, a in zip(names, accs)}
        yield pd.DataFrame([[k[0], *_encode_out(results, result_types)]], columns=["_key", *names_out])

    out = prepared.groupBy("_key").applyInPandasWithState(fold, f"_key {key_type}, {out_ddl}", "accs binary",
                                                          "update", GroupStateTimeout.NoTimeout)
    return out.select(F.col("_key").alias(key), *restore)
