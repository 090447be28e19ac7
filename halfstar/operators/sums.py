"""Element-wise sums of NumPy arrays over all rows of a table, such as the gradient of a fixed-size model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.expressions import named_exprs


def sum_arrays(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the arrays of size ``length`` that ``batch_fn`` returns for each record batch.

    Partial sums are reduced on the executors, so the driver receives one result rather than one per task.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(length))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = (
        df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .agg(*named_exprs(value="sum(value)"))
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(indices, values, length).astype(float)
