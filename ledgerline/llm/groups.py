"""Run a numpy function on groups that Spark has shuffled together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``function`` applied to each group of equal ``keys``, one group in memory at a time.

    Many small groups share a task and its Arrow batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0) if batch.num_rows > 1 else np.zeros(0, bool)
            bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for start, stop in zip(bounds, bounds[1:]):
                key = tuple(c[start] for c in columns)
                if held and key != last and (found := function(pa.Table.from_batches(held))) is not None:
                    yield found
                held = [*held, batch.slice(start, stop - start)] if held and key == last else [batch.slice(start, stop - start)]
                last = key
        if held and (found := function(pa.Table.from_batches(held))) is not None:
            yield found

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
