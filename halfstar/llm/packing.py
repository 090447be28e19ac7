"""Packing document pieces into training sequences with best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and the cost of attention within documents,
which is the sum of their squared lengths. Pieces are placed longest first, each in the best-fitting
sequence with capacity left in all three (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from halfstar.llm.corpus import isolate_columns
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the heuristic that selects a sequence for each piece.

    :param documents: maximum number of pieces per sequence; unlimited by default.
    :param attention: maximum sum of squared piece lengths; unlimited by default.
    :param rule: ``norm`` minimizes the weighted norm of the capacity remaining after placement;
        ``dot`` maximizes the weighted dot product of the remaining capacity and the piece's demand.
    :param weights: weights for tokens, documents and attention, each normalized by its capacity.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"the rule must be norm or dot, not {self.rule}")

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        return np.array(
            [
                self.tokens,
                self.documents or self.tokens,
                self.attention or self.tokens**2,
            ],
            float,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.capacity[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return their sequences and offsets. Ties go to the oldest sequence."""
        capacity = self.capacity
        min_length = lengths.min()
        weights = np.array(self.weights) / capacity**2
        remaining = np.empty((3, len(lengths)))
        open_sequences = np.empty(len(lengths), np.int64)
        sequences = np.empty_like(open_sequences)
        offsets = np.empty_like(open_sequences)
        num_sequences = num_open = 0
        for piece, length in enumerate(lengths.tolist()):
            demand = np.array([[length], [1], [length * length]], float)
            candidates = np.flatnonzero((remaining[:, :num_open] >= demand).all(axis=0))
            if len(candidates):
                available = remaining.take(candidates, axis=1)
                costs = (
                    (available - demand) ** 2
                    if self.rule == "norm"
                    else -available * demand
                )
                slot = candidates[np.argmin(weights @ costs)]
            else:
                slot = num_open
                remaining[:, slot], open_sequences[slot] = capacity, num_sequences
                num_sequences = num_sequences + 1
                num_open = num_open + 1
            sequences[piece], offsets[piece] = (
                open_sequences[slot],
                self.tokens - remaining[0, slot],
            )
            remaining[:, slot] -= demand[:, 0]
            if remaining[0, slot] < min_length or remaining[1, slot] < 1:
                num_open -= 1
                remaining[:, slot:num_open] = remaining[:, slot + 1 : num_open + 1]
                open_sequences[slot:num_open] = open_sequences[slot + 1 : num_open + 1]
        return sequences, offsets


@isolate_columns("doc_id", "piece", "length")
def pack_pieces(
    pieces: DataFrame, fit: BestFitConfig, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign every piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    A piece that fills a sequence is never shuffled. The rest are hash-partitioned into shards of
    about ``shard_pieces``, which are packed independently. Each shard has the corpus's length
    distribution regardless of input order or skew, so sharding barely affects packing efficiency.

    Pieces of equal length are placed in order of ``doc_id`` and ``piece``, nulls last, and duplicate
    rows are placed separately. A ``length`` that is null, below 1 or too large for an empty sequence
    raises ``ValueError``. Empty input gives empty output, and other columns pass through.
    """
    with_row_ids = pieces.withColumn("row", monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        with_row_ids,
        partial=f"count_if(length < {fit.tokens})",
        unfit=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {fit.longest_piece})",
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have between 1 and {fit.longest_piece} tokens"
        )
    full_pieces = materialized.where(f"length = {fit.tokens}").selectExpr(
        "* EXCEPT (row)", "row AS sequence_id", "0L AS offset"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "row")),
            ]
        )
        sequences, offsets = fit.place(shard["length"].to_numpy())
        # Use the row id of a sequence's first piece as its id, which is unique across shards.
        sequence_ids = shard["row"].to_numpy()[offsets == 0]
        packed = shard.drop_columns(["row", "shard"]).append_column(
            "sequence_id", pa.array(sequence_ids[sequences])
        )
        return packed.append_column("offset", pa.array(offsets))

    num_shards = max(math.ceil(metrics["partial"] / shard_pieces), 1)
    sharded = materialized.where(f"length < {fit.tokens}").withColumn(
        "shard", expr(f"int(pmod(xxhash64(row), {num_shards}))")
    )
    sharded = sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(pieces.sparkSession)), "shard"
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, full_pieces.schema)
        .unionByName(full_pieces)
    )
