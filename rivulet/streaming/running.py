"""Running outputs on streams that stay parallel when one key is hot.

Keyed state hands all new rows of a key to one task. Here each micro-batch goes through the
batch operator instead, which splits a hot key over many tasks, and continues from a table
with one row of state per key: the state enters as leading rows that are not emitted. Output
and state are written per batch id, so a replayed micro-batch starts from the same state and
replaces what its first attempt wrote. A key's order must not go backwards between
micro-batches; the query fails if it does.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.operators import custom, running, windows
from rivulet.operators.joins import DEFAULT_BROADCAST_ROWS
from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_order_buckets
from rivulet.streaming.sinks import table_before, table_handler, write_batch

#: Order value of the rows that carry state: before every real one.
SEED = -(2 ** 62)

Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def continued(folder: str, step: Step, key: str = "id", order: str = "seq",
              also: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler for ``step(rows, state) -> (output, new state)``.

    ``state`` holds the keys of the micro-batch that earlier ones have seen (None before the
    first), and the new state one row per key with ``last``, its latest order. Output goes to
    ``folder/out`` and, with ``also``, to a handler of the caller.
    """
    table = f"{folder}/state"
    keep = table_handler(table, [key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        state = table_before(rows.sparkSession, table, [key], batch_id)
        if state is not None:
            first = rows.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_first"))
            state = state.join(first, F.col(key).eqNullSafe(F.col("_key"))).drop("_key").persist()
            back = state.filter(F.col("_first") <= F.col("last")).first()
            if back is not None:
                raise ValueError(f"order went backwards for key {back[key]!r}: {back['_first']} after {back['last']}")
        out, after = step(rows, state)
        out = out.persist()
        write_batch(out, f"{folder}/out", batch_id)
        keep(after if after is not None else latest(out, key, order), batch_id)
        if also is not None:
            also(out, batch_id)
        for frame in (out, state, rows):
            if frame is not None:
                frame.unpersist()
    return handle


def latest(out: DataFrame, key: str, order: str) -> DataFrame:
    """Each key's last output row, as the state from which the next micro-batch goes on."""
    values = [c for c in out.columns if c not in (key, order)]
    last = out.groupBy(key).agg(F.max(order).alias("last"), F.max_by(F.struct(*values), order).alias("_row"))
    return last.select(key, "last", *[F.col(f"_row.{c}").alias(c) for c in values])


def _with_state(rows: DataFrame, state: DataFrame | None, order: str) -> DataFrame:
    if state is None:
        return rows
    return rows.unionByName(state.select(F.lit(SEED).alias(order), *[c for c in rows.columns if c != order]))


def hottest_so_far(key: str = "id", value: str = "temperature", order: str = "seq", ts_ms: str = "ts_ms",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Step:
    """Each key's hottest row so far, after every row (see :func:`rivulet.operators.running.running_max_by`)."""
    def step(rows: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
        both = _with_state(rows.select(order, key, ts_ms, value), state, order)
        best = running.running_max_by(both, key, value, order, ts_ms, rows_per_bucket)
        return best.filter(F.col(order) > SEED), None
    return step


def max_with_own_time(key: str = "id", value: str = "temperature", order: str = "seq", ts_ms: str = "ts_ms",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Step:
    """Each row's own time with the key's maximum so far (see :func:`rivulet.operators.running.running_max_latest`)."""
    def step(rows: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
        both = _with_state(rows.select(order, key, ts_ms, value), state, order)
        best = running.running_max_latest(both, key, value, order, ts_ms, rows_per_bucket)
        return best.filter(F.col(order) > SEED), None
    return step


def jumps(least: float, key: str = "id", value: str = "temperature", order: str = "seq",
          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Step:
    """Rows whose ``value`` differs from that of the key's previous row by ``least`` or more."""
    def step(rows: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        both = rows if state is None else rows.unionByName(
            state.select(F.lit(SEED).alias(order), key, value), allowMissingColumns=True)
        bucketed, n_buckets = add_order_buckets(both, order, rows_per_bucket)
        compared = running.previous_value(bucketed, key, value, order, n_buckets)
        found = compared.filter((F.col(order) > SEED) & (F.abs(F.col(value) - F.col(f"previous_{value}")) >= least))
        return found, latest(rows.select(key, order, value), key, order)
    return step


def sliding_mean(key: str = "id", value: str = "temperature", order: str = "seq", size: int = 10, slide: int = 2,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Step:
    """Sliding count windows (see :func:`rivulet.operators.windows.count_window_mean`).

    The state is a key's number of rows and its last ones: those that the next windows reach
    back to, and up to ``slide - 1`` more, so that windows end at the same rows as before.
    """
    def step(rows: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = rows.select(key, order, value)
        both, counts = rows, rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("last"))
        if state is not None:
            both = rows.unionByName(state.select(key, F.posexplode("recent").alias("_at", value)).select(
                key, (F.lit(SEED) + F.col("_at")).alias(order), value))
            before = state.select(F.col(key).alias("_key"), F.col("n").alias("_n"), F.size("recent").alias("_held"))
            before = F.broadcast(before) if state.count() <= DEFAULT_BROADCAST_ROWS else before

        def with_state(frame: DataFrame) -> DataFrame:
            return (frame.withColumns({"_n": F.lit(0), "_held": F.lit(0)}) if state is None else
                    frame.join(before, F.col(key).eqNullSafe(F.col("_key")), "left").fillna(0, ["_n", "_held"]))

        means = with_state(windows.count_window_mean(both, key, value, order, size, slide, rows_per_bucket))
        out = means.filter(F.col("n") > F.col("_held")).select(
            key, (F.col("n") + F.col("_n") - F.col("_held")).alias("n"), "avg_temperature")

        newest = Window.partitionBy(key).orderBy(F.desc(order))
        recent = (both.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= size + slide - 2)
                  .groupBy(F.col(key).alias("_of")).agg(F.sort_array(F.collect_list(F.struct(order, value))).alias("_rows")))
        total = with_state(counts).withColumn("n", F.col("n") + F.col("_n"))
        held = F.least(F.col("n"), size - 1 + F.pmod(F.col("n") - (size - 1), F.lit(slide))).cast("int")
        after = total.join(recent, F.col(key).eqNullSafe(F.col("_of")), "left").select(
            key, "n", "last", F.expr("coalesce(_rows, array())").getField(value).alias("_values"), held.alias("_keep"))
        return out, after.select(key, "n", "last", F.slice("_values", F.size("_values") - F.col("_keep") + 1, F.col("_keep")).alias("recent"))
    return step


def aggregates(key: str, accumulators: dict[str, tuple[custom.Accumulator, str, str]],
               folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that keeps a user's aggregates per key in ``folder/table``.

    Every task folds its own rows of a micro-batch; only these partial accumulators meet those
    kept from earlier micro-batches (see :func:`rivulet.operators.custom.aggregate`).
    """
    keep = table_handler(f"{folder}/table", [key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = custom.partial_aggregates(batch, key, accumulators).persist()
        before = table_before(batch.sparkSession, f"{folder}/table", [key], batch_id)
        if before is not None:
            touched = parts.select(F.col("_key").alias("_other")).distinct()
            before = before.join(touched, F.col(key).eqNullSafe(F.col("_other")), "left_semi")
            parts = parts.unionByName(before.select(F.col(key).alias("_key"), "_acc"))
        keep(custom.merge_aggregates(parts, key, accumulators, keep_state=True), batch_id)
        parts.unpersist()
    return handle


def user_fold(fn: Callable[[dict, dict], dict], folder: str, key: str = "id", order: str = "seq",
              fields: tuple[str, ...] = ("id", "ts_ms", "temperature")) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler for a user's fold per key (see :func:`rivulet.operators.custom.keyed_reduce`).

    Every step goes to ``folder/out``, and each key's accumulator to the table ``folder/state``.
    Rows run through the fold in order, so a task holds one accumulator and one Arrow batch
    of rows, however many new rows a key has.
    """
    names = list(dict.fromkeys([order, *fields]))
    table = f"{folder}/state"
    keep = table_handler(table, ["_key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(key).alias("_key"), *names, F.lit(None).cast("binary").alias("_state"))
        schema = rows.schema
        before = table_before(rows.sparkSession, table, ["_key"], batch_id)
        if before is not None:
            touched = rows.select(F.col("_key").alias("_other")).distinct()
            before = before.join(touched, F.col("_key").eqNullSafe(F.col("_other")), "left_semi")
            rows = rows.unionByName(before.select("_key", F.lit(SEED).alias(order), "_state"), allowMissingColumns=True)
        ordered = rows.repartition("_key").sortWithinPartitions("_key", order)
        steps = ordered.mapInArrow(_folded(fn, order, names, to_arrow_schema(schema)), schema).persist()
        write_batch(steps.select(*names), f"{folder}/out", batch_id)
        keep(steps.filter(F.col("_state").isNotNull()).select("_key", "_state"), batch_id)
        steps.unpersist()
    return handle


def _folded(fn: Callable[[dict, dict], dict], order: str, names: list[str],
            schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold sorted rows key by key. A key's last step also carries its state: accumulator and latest order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, acc, last = None, None, None  # the latest step waits until it is known whether its key goes on
        for batch in batches:
            steps = []
            for row in batch.to_pylist():
                key, state = row.pop("_key"), row.pop("_state")
                if state is not None:
                    if held is not None:
                        steps.append({**held, "_state": pickle.dumps((acc, held[order]))})
                    held, (acc, last) = None, pickle.loads(state)
                    continue
                if held is not None:
                    ended = held["_key"] != key
                    steps.append({**held, "_state": pickle.dumps((acc, held[order]))} if ended else held)
                    acc = None if ended else acc
                elif last is not None and row[order] <= last:
                    raise ValueError(f"order went backwards for key {key!r}: {row[order]} after {last}")
                acc = dict(row) if acc is None else fn(acc, row)
                held = {"_key": key, **{n: row[n] if n == order else acc.get(n) for n in names}}
            yield pa.RecordBatch.from_pylist(steps, schema=schema)
        if held is not None:
            yield pa.RecordBatch.from_pylist([{**held, "_state": pickle.dumps((acc, held[order]))}], schema=schema)
    return run
