"""User logic: map and filter functions, flat maps, keyed folds, mergeable aggregates and
maps with per-task setup and teardown.

Built-in Column expressions are always preferred (they stay in the JVM). Python
callables run through Arrow batches (``pandas_udf``, ``mapInArrow``, ``applyInArrow``);
Arrow keeps nulls and NaN apart, which pandas float columns cannot.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.running import key_by
from rivulet.session import ship_code

ship_code()


def map_filter(df: DataFrame, predicate: Callable[[Any], bool] | Column | None, fn: Callable[[Any], Any] | Column,
               value: str, out: str, out_type: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Keep rows whose ``value`` passes ``predicate``, then add ``out = fn(value)``.

    A Column argument is used as is; a Python callable is applied to one value at a time
    inside a vectorised Arrow UDF, once per row that reaches it.
    """
    if predicate is not None:
        if isinstance(predicate, Column):
            df = df.filter(predicate)
        else:
            @F.pandas_udf("boolean")
            def keep_row(values: pd.Series) -> pd.Series:
                return values.map(lambda v: bool(predicate(v)))
            df = df.filter(keep_row(F.col(value)))
    if isinstance(fn, Column):
        mapped = fn
    else:
        @F.pandas_udf(out_type)
        def apply(values: pd.Series) -> pd.Series:
            return values.map(fn)
        mapped = apply(F.col(value))
    return df.select(*keep, value, mapped.alias(out))


def flat_map(df: DataFrame, fn: Callable[[Any], Iterable[tuple]], value: str, schema: str,
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Apply ``fn(value) -> iterable of tuples`` to every row; each tuple becomes a row with the
    ``keep`` columns and ``pos``, its 0-based position among the row's outputs. Rows whose
    function yields nothing contribute no row. ``schema`` names the tuple's fields."""
    in_schema = df.select(*keep).schema
    out_schema = StructType([*in_schema.fields, *StructType.fromDDL("pos int").fields, *StructType.fromDDL(schema).fields])
    arrow_schema = _arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                for pos, item in enumerate(fn(rec[value])):
                    rows.append((*[rec[k] for k in keep], pos, *item))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow_schema)

    return df.select(*keep, value).mapInArrow(run, out_schema)


def keyed_reduce(df: DataFrame, fn: Callable[[dict, dict], dict], key: str = "id", order: str = "seq",
                 fields: tuple[str, ...] = ("id", "ts_ms", "temperature"), out_types: str | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(acc, row) -> acc``; the first row is the seed.
    Every step is emitted with the row's ``order`` value: one output row per input row.

    Rows are hash-partitioned by key and sorted, then streamed through ``mapInArrow`` with
    the accumulator carried across Arrow batches; a key's rows are never gathered in memory.
    A general fold is sequential within a key, so one key is folded by one task.
    """
    cols = [order, *[f for f in fields if f != order]]
    src = df.select(*{c: None for c in [key, *cols]})
    keyed = key_by(src, key, order)
    out_schema = src.select(*cols).schema if out_types is None else StructType.fromDDL(out_types)
    arrow_schema = _arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc, started = None, None, False
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                k = row.pop("key")
                if not started or k != current:
                    current, acc, started = k, dict(row), True
                else:
                    acc = fn(acc, row)
                out.append({n: (row[n] if n == order else acc.get(n)) for n in names})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return keyed.mapInArrow(run, out_schema)


@dataclass
class Accumulator:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, value) -> acc``,
    ``merge(acc, acc) -> acc`` and ``result(acc) -> value``."""
    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def aggregate(df: DataFrame, key: str, accumulators: dict[str, tuple[Accumulator, str, str]],
              max_keys_in_memory: int = 100_000) -> DataFrame:
    """Run user aggregates per key. ``accumulators`` maps an output name to
    ``(accumulator, input column, result type)``.

    Each task folds its rows into one accumulator per key it holds (map-side combine),
    handing its partial accumulators on whenever it holds ``max_keys_in_memory`` keys;
    the partials are shuffled by key, sorted, and merged one key at a time. A hot key
    sends a few small records per task, never its rows, and no task keeps more than a
    bounded number of accumulators.
    """
    return merge_aggregates(partial_aggregates(df, key, accumulators, max_keys_in_memory), key, accumulators)


def partial_aggregates(df: DataFrame, key: str, accumulators: dict[str, tuple[Accumulator, str, str]],
                       max_keys_in_memory: int = 100_000) -> DataFrame:
    """Each task's own accumulators: ``_key`` and ``_acc``, pickled, without a shuffle."""
    names = list(accumulators)
    inputs = {n: accumulators[n][1] for n in names}
    src = df.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_in_{n}") for n, c in inputs.items()])
    key_type = src.schema["_key"].dataType.simpleString()
    partial_schema = StructType.fromDDL(f"_key {key_type}, _acc binary")
    partial_arrow = _arrow_schema(partial_schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[Any, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                state = accs.get(row["_key"])
                if state is None:
                    if len(accs) >= max_keys_in_memory:
                        yield pa.RecordBatch.from_pylist(
                            [{"_key": k, "_acc": pickle.dumps(v)} for k, v in accs.items()], schema=partial_arrow)
                        accs = {}
                    state = accs[row["_key"]] = [accumulators[n][0].create() for n in names]
                for i, n in enumerate(names):
                    state[i] = accumulators[n][0].add(state[i], row[f"_in_{n}"])
        yield pa.RecordBatch.from_pylist([{"_key": k, "_acc": pickle.dumps(v)} for k, v in accs.items()],
                                         schema=partial_arrow)

    return src.mapInArrow(combine, partial_schema)


def merge_aggregates(partials: DataFrame, key: str, accumulators: dict[str, tuple[Accumulator, str, str]],
                     keep_state: bool = False) -> DataFrame:
    """Results per key of what :func:`partial_aggregates` gave; with ``keep_state`` also the
    merged accumulators as ``_acc``, to be merged with later ones."""
    names = list(accumulators)
    key_type = partials.schema["_key"].dataType.simpleString()
    out_schema = StructType.fromDDL(", ".join([f"{key} {key_type}"] + [f"{n} {accumulators[n][2]}" for n in names]
                                              + ["_acc binary"] * keep_state))
    out_arrow = _arrow_schema(out_schema)

    def result_row(k: Any, state: list) -> dict:
        row = {key: k, "_acc": pickle.dumps(state)} if keep_state else {key: k}
        row.update({n: accumulators[n][0].result(a) for n, a in zip(names, state)})
        return row

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, started = None, None, False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                part = pickle.loads(row["_acc"])
                if started and row["_key"] == current:
                    state = [accumulators[n][0].merge(a, b) for n, a, b in zip(names, state, part)]
                    continue
                if started:
                    done.append(result_row(current, state))
                current, state, started = row["_key"], part, True
            yield pa.RecordBatch.from_pylist(done, schema=out_arrow)
        if started:
            yield pa.RecordBatch.from_pylist([result_row(current, state)], schema=out_arrow)

    # Partials are shuffled by key and sorted, so each task merges its keys one at a time.
    return partials.repartition("_key").sortWithinPartitions("_key").mapInArrow(merge, out_schema)


def map_with_lifecycle(df: DataFrame, fn: Callable[[dict, dict], dict], out_schema: str,
                       setup: Callable[[int], dict] | None = None, teardown: Callable[[dict], None] | None = None,
                       columns: tuple[str, ...] | None = None) -> DataFrame:
    """Map rows with per-task setup and teardown.

    ``setup(task_index)`` runs once per task before its first row (also for tasks with no
    rows) and returns a context dict; ``fn(context, row)`` maps one row; ``teardown(context)``
    runs once after the last row, also when the task fails midway. The context holds
    ``task_index``, the 0-based index of the parallel task.
    """
    schema = StructType.fromDDL(out_schema)
    arrow_schema = _arrow_schema(schema)
    src = df.select(*columns) if columns else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        context = setup(index) if setup else {}
        context.setdefault("task_index", index)
        try:
            for batch in batches:
                yield pa.RecordBatch.from_pylist([fn(context, row) for row in batch.to_pylist()], schema=arrow_schema)
        finally:
            if teardown:
                teardown(context)

    return src.mapInArrow(run, schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
