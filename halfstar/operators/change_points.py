"""Change point detection in the mean of many series, using PELT (Killick et al., JASA 2012).

A segment's squared error can be computed from counts and sums alone, so rows are pre-aggregated per
time step. Series length is then bounded by the calendar rather than by row count, and each task
segments many series in one vectorized pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from halfstar.functions.expressions import named_exprs
from halfstar.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COST_TOLERANCE = 1e-6
SERIES_PER_BATCH = 2048


def segment_series(steps: DataFrame, key: str, penalty: float) -> DataFrame:
    """Segment each series to minimize the within-segment squared error plus ``penalty`` per change point.

    Segmentations within ``COST_TOLERANCE`` of the minimum cost are tied. Ties are broken by the earliest
    start of the last segment, then of the preceding segment, and so on.

    :param steps: one row per ``key`` and ``step`` (such as a month), with the count ``n`` and sum ``total`` of its values.
    :return: ``key``; each segment's ``first`` and ``last`` step, ``n`` and ``mean``; and its ``shift``
        from the previous segment's mean, null for the first segment.
    """
    if penalty < 0:
        raise ValueError(f"a penalty cannot be negative: {penalty}")
    dtypes = dict(steps.dtypes)
    schema = f"{key} {dtypes[key]}, first {dtypes['step']}, last {dtypes['step']}, n bigint, mean double, shift double"
    sorted_steps = named_exprs(
        steps="sort_array(collect_list(struct(step, bigint(n) AS n, double(total) AS total)))"
    )
    series = (
        steps.repartition(get_shuffle_partitions(steps.sparkSession), key)
        .groupBy(key)
        .agg(*sorted_steps)
    )
    return series.mapInArrow(partial(_segment_batches, penalty=penalty), schema)


def find_period_starts(
    lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start index of every segment, for concatenated series of the given ``lengths``."""
    offsets, series_ids = np.cumsum(lengths) - lengths, np.repeat(
        np.arange(len(lengths)), lengths
    )
    # Center each series on its mean so that the prefix sums stay precise enough to detect ties.
    centered = (
        totals
        - counts
        * (np.add.reduceat(totals, offsets) / np.add.reduceat(counts, offsets))[
            series_ids
        ]
    )
    prefix_count = np.append(0, np.cumsum(counts))
    prefix_sum = np.append(0, np.cumsum(centered))
    prefix_cost = np.zeros(len(counts))
    min_cost = np.full(len(counts), np.inf)

    def compute_cost(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum cost through ``ends`` with a last segment from ``starts``, minus the constant sum of squares."""
        explained = (prefix_sum[ends + 1] - prefix_sum[starts]) ** 2 / (
            prefix_count[ends + 1] - prefix_count[starts]
        )
        return prefix_cost[starts] - explained

    starts = offsets
    for step in range(lengths.max()):
        ends = offsets[series_ids[starts]] + step
        costs = compute_cost(starts, ends)
        np.minimum.at(min_cost, ends, costs)
        next_starts = offsets[lengths > step + 1] + step + 1
        prefix_cost[next_starts] = min_cost[next_starts - 1] + penalty
        # Prune starts whose cost exceeds the minimum by more than the penalty; they can never become optimal.
        is_candidate = (costs <= min_cost[ends] + penalty + COST_TOLERANCE) & (
            lengths[series_ids[starts]] > step + 1
        )
        starts = np.append(starts[is_candidate], next_starts)

    segment_starts, slack = [], np.full(len(lengths), COST_TOLERANCE)
    while len(offsets):
        active_offsets = np.cumsum(lengths) - lengths
        active_ids = np.repeat(np.arange(len(lengths)), lengths)
        starts, ends = (offsets - active_offsets)[active_ids] + np.arange(
            len(active_ids)
        ), (offsets + lengths - 1)[active_ids]
        excess = compute_cost(starts, ends) - min_cost[ends]
        earliest = np.minimum.reduceat(
            np.where(excess <= slack[active_ids], starts, ends), active_offsets
        )
        segment_starts.append(earliest)
        lengths = earliest - offsets
        slack = slack - excess[active_offsets + lengths]
        offsets, slack, lengths = (
            values[lengths > 0] for values in (offsets, slack, lengths)
        )
    return np.sort(np.concatenate(segment_starts))


def _segment_batches(
    batches: Iterable[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, SERIES_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), SERIES_PER_BATCH)
    )
    for chunk in chunks:
        lengths = chunk["steps"].value_lengths().to_numpy().astype(np.int64)
        steps, counts, totals = chunk["steps"].flatten().flatten()
        counts = counts.to_numpy()
        totals = totals.to_numpy()
        starts = find_period_starts(lengths, counts, totals, penalty)
        series_ids = np.repeat(np.arange(len(lengths)), lengths)[starts]
        n = np.add.reduceat(counts, starts)
        means = np.add.reduceat(totals, starts) / n
        yield pa.record_batch(
            {
                chunk.column_names[0]: chunk.column(0).take(series_ids),
                "first": steps.take(starts),
                "last": steps.take(np.append(starts[1:], len(steps)) - 1),
                "n": n,
                "mean": means,
                "shift": pa.array(
                    np.diff(means, prepend=0), mask=np.diff(series_ids, prepend=-1) > 0
                ),
            }
        )
