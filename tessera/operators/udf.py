"""User extension points: column functions, row expanders and mergeable aggregates.

All three run user Python through Arrow batches (pandas), never row at a time:

* :func:`map_column` -- one value per row, with broadcast side data.
* :func:`flat_map` -- zero or more rows per input row.
* :func:`fold_by_key` -- a user aggregate given as ``zero, add, merge, finish``.
  Each partition folds its rows into one partial state per key, then partials
  are shuffled by key and merged. A key holding a third of all rows still sends
  only one small partial per partition through the shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructField, StructType


def map_column(df: DataFrame, column: str, fn: Callable[[pd.Series, object], pd.Series], return_type: DataType,
               side_data: object = None) -> Column:
    """A column computed by ``fn(values, side_data)`` over Arrow batches; side data is broadcast once."""
    shared = df.sparkSession.sparkContext.broadcast(side_data)

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return fn(values, shared.value)

    return apply(F.col(column))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it may emit any number of rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def fold_by_key(df: DataFrame, keys: list[str], zero: Callable[[], object], add: Callable[[object, pd.DataFrame], object],
                merge: Callable[[object, object], object], finish: Callable[[object], dict], schema: str) -> DataFrame:
    """A user-defined mergeable aggregate per key; the result does not depend on partitioning."""
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType(key_fields + [StructField("_state", BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                k = key if isinstance(key, tuple) else (key,)
                states[k] = add(states[k] if k in states else zero(), rows)
        if states:
            rows = [list(k) + [pickle.dumps(s)] for k, s in states.items()]
            yield pd.DataFrame(rows, columns=keys + ["_state"])

    out_schema = StructType(key_fields + list(_parse_schema(df, schema).fields))

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        state = zero()
        for blob in group["_state"]:
            state = merge(state, pickle.loads(blob))
        row = {k: group[k].iloc[0] for k in keys}
        row.update(finish(state))
        return pd.DataFrame([row], columns=out_schema.fieldNames())

    return df.mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(combine, out_schema)


def _parse_schema(df: DataFrame, ddl: str) -> StructType:
    return df.sparkSession.createDataFrame([], ddl).schema
