"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order, repeated up to the configured limit, and
split into fixed-size blocks. Each slot in the mix (a ``seat`` in apportionment terms) goes to the source
with the highest quotient ``target / (2 * won + 1)``, where ``won`` is the number of slots it already has.
Consecutive slots form a shard, so every shard has integer quotas and rounding error does not
accumulate across shards. Blocks are selected only after the quotas are fixed.

All state, including the list of sources, is held in DataFrames, so this scales to millions of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from halfstar.functions.expressions import double, named_exprs
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_by_document,
    with_text_hash,
    let,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import with_running_totals
from halfstar.session import get_rows_per_task, get_shuffle_partitions
from halfstar.storage.scratch import materialize, materialize_with_metrics

# A prime larger than any block count, so striding modulo that count visits each block exactly once.
STRIDE = 9_007_199_254_740_881

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Size, repetition and sharding settings for a data mix.

    :param scale: size of the mix as a multiple of the corpus size.
    :param max_repeats: maximum number of times any token may be used.
    :param block_tokens: tokens per block. Only a block that exhausts its source's repeats may be shorter.
    :param shard_blocks: number of blocks in every shard except the last.
    """

    scale: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 128
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_repeats, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "a mix needs a scale of at least 0, and repeats, blocks and shards of at least 1"
            )


DEFAULT_MIX_CONFIG = MixConfig()


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix. Contains only metadata, not document text.

    :param sources: ``source``, ``source_size``, ``weight`` and ``target``.
    :param quotas: the number of blocks (``quota``) that each ``shard`` takes from each ``source``.
    :param documents: every input ``row`` with its key, ``source``, ``size``, ``source_size`` and ``target``.
    :param pieces: the document slices that make up each ``block`` of a ``source`` in a ``shard``. Each slice is
        ``length`` tokens of document ``row``, beginning at token ``start`` and placed at ``offset`` in the block.
    """

    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with the number of its tokens used in the mix (``taken``), including repeats."""
        token_counts_df = self.pieces.groupBy("row").agg(
            *named_exprs(taken="sum(length)")
        )
        usage_df = self.documents.join(token_counts_df, "row", "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each block's ``shard``, ``source``, ``block`` and the ``texts`` of its pieces. Sizes must be in words."""
        doc_pieces_df = self.pieces.groupBy("row").agg(
            *named_exprs(pieces="collect_list(struct(*))")
        )
        doc_pieces_df = self.documents.select("row", *DOCUMENT_KEY).join(
            doc_pieces_df, "row"
        )
        joined_df = join_by_document(
            doc_pieces_df,
            with_text_hash(docs.select("doc_id", "text")).dropDuplicates(DOCUMENT_KEY),
            "inner",
        )

        def with_text(words: Column, piece: Column) -> Column:
            piece_words = F.slice(
                words, (piece["start"] + 1).cast("int"), piece["length"].cast("int")
            )
            return piece.withField("text", array_join(piece_words, ""))

        words_with_whitespace = regexp_extract_all(
            "text", lit(rf"{WORD_PATTERN}\s*"), 0
        )
        pieces_with_text = let(
            words_with_whitespace,
            lambda words: transform("pieces", lambda piece: with_text(words, piece)),
        )
        sorted_texts_agg = named_exprs(
            texts="sort_array(collect_list(struct(offset, text))).text"
        )
        return (
            joined_df.select(inline(pieces_with_text))
            .groupBy("shard", "source", "block")
            .agg(*sorted_texts_agg)
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    config: MixConfig = DEFAULT_MIX_CONFIG,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix that allocates tokens to each ``source`` in proportion to its weight, subject to the repeat limit.

    Null sources are grouped as one source, and sources without a positive weight contribute nothing.
    Null and empty texts have size 0, long texts span multiple blocks, and duplicate rows are treated as
    separate documents. Quotient ties go to the source that sorts first, with nulls last. The plan is
    deterministic for the same rows and seed, and empty input yields empty DataFrames. Other columns are ignored.

    :param weight_fn: assigns source weights; see :func:`fixed_weights`, :func:`tempered_weights` and
        :func:`round_robin_weights`.
    :param size: token count per document; defaults to the number of whitespace-separated words.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes_df = with_text_hash(
        docs.select(
            "doc_id",
            "text",
            "source",
            greatest(size.cast("bigint"), lit(0)).alias("size"),
        )
    )
    doc_sizes_df = materialize(
        doc_sizes_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    source_sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(*named_exprs(source_size="sum(size)"))
    )
    sources_df = materialize(compute_source_targets(weight_fn(source_sizes_df), config))
    quotas_df = materialize(apportion_blocks(sources_df, config))
    documents_df = materialize(
        _with_token_offsets(
            lookup_join(
                doc_sizes_df, sources_df.drop("weight"), "source", null_safe=True
            ),
            config,
        )
    )
    return MixPlan(
        sources_df,
        quotas_df,
        documents_df,
        _split_at_block_boundaries(
            documents_df, _select_blocks(quotas_df, config), config
        ),
    )


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up each source's weight in ``weights``, using ``default_weight`` for unlisted sources."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = coalesce(
        weight_map.cast("map<string, double>")[col("source")], lit(default_weight)
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def tempered_weights(exponent: float) -> WeightFunction:
    """Weight each source by its size raised to ``exponent``: 1 is proportional to size, and 0 is uniform."""
    return lambda sources_df: sources_df.withColumn(
        "weight", F.pow("source_size", exponent)
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources_df, [asc_nulls_last("source")], place="1"
        )
        weight_index = F.expr(f"int((place - 1) % {len(weights)})")
        return ranked_df.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        ).drop("place")

    return assign_weights


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` token count: its weighted share of the mix, with any excess over its repeat limit redistributed.

    This is water-filling: all uncapped sources get the same *level* of tokens per unit of weight.
    Sources reach their cap in order of supply per unit of weight. Assuming that too few or too many are
    capped can only underestimate the level, so the true level is the maximum over all cutoffs in that
    order and no iteration is needed.
    """
    supply_df = sources_df.withColumn("supply", col("source_size") * config.max_repeats)
    sources_df, metrics = materialize_with_metrics(
        supply_df, size="coalesce(sum(source_size), 0)"
    )
    # Sort in descending order so the running totals cover the sources that are still uncapped.
    sort_order = [F.expr("supply / weight").desc(), "source"]
    uncapped_df = with_running_totals(
        sources_df.where("weight > 0"),
        sort_order,
        open_supply="supply",
        open_weight=_fixed_point_sql("weight"),
    )
    capped_supply = sources_df.where("weight > 0").agg(F.sum("supply")).scalar() - col(
        "open_supply"
    )
    candidate_level = (config.scale * float(metrics["size"]) - capped_supply) / F.expr(
        "greatest(double(open_weight), weight)"
    )
    level = (
        uncapped_df.select(candidate_level.alias("level"))
        .agg(F.max("level"))
        .first()[0]
    )
    return sources_df.selectExpr(
        "* EXCEPT (supply)",
        f"if(weight > 0, least(supply, {double(level)} * weight), 0) target",
    )


def apportion_blocks(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate blocks totalling the sum of the targets to sources by highest quotient, filling shards in order.

    A source receives no more blocks once its target is covered.

    :return: ``shard``, ``source``, ``source_size``, ``quota`` and ``won``, the number of blocks
        allocated to the source in earlier shards.
    """
    spark = sources_df.sparkSession
    total_blocks = round(
        sources_df.selectExpr(
            f"coalesce(sum({_fixed_point_sql('target')}), 0)"
        ).first()[0]
        / config.block_tokens
    )
    # Generate quotients in chunks so a large source is not exploded in a single task.
    chunk_size = get_rows_per_task(spark)
    last_index_sql = f"ceil(target / {config.block_tokens}) - 1"
    quotients_df = (
        sources_df.where("target > 0")
        .selectExpr(
            "source",
            "source_size",
            "target",
            f"explode(sequence(0L, {last_index_sql}, {chunk_size}L)) AS first",
        )
        .repartition(get_shuffle_partitions(spark), "source", "first")
        .withColumn(
            "won",
            F.expr(
                f"explode(sequence(first, least(first + {chunk_size - 1}, {last_index_sql})))"
            ),
        )
        .selectExpr(
            "source", "source_size", "won", "target / (2 * won + 1) AS quotient"
        )
    )
    return (
        with_running_totals(
            quotients_df, [desc("quotient"), asc_nulls_last("source")], seat="1"
        )
        .where(col("seat") <= total_blocks)
        .groupBy(
            *named_exprs(shard=f"(seat - 1) div {config.shard_blocks}"),
            "source",
            "source_size",
        )
        .agg(*named_exprs(quota="count(*)", won="min(won)"))
    )


def _fixed_point_sql(expr: str) -> str:
    """Return SQL that casts ``expr`` to a decimal, so summation order across tasks cannot change the allocation."""
    return f"CAST({expr} AS DECIMAL(32, 15))"


def _with_token_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``ends``, each document's end token offset within its source. Duplicate rows are interchangeable in the ordering."""
    keyed_df = docs.select(
        "*",
        struct("source").alias("stream"),
        xxhash64(*DOCUMENT_KEY, lit(config.seed)).alias("lot"),
    )
    return with_running_totals(
        keyed_df, ["lot", *DOCUMENT_KEY, "size", "row"], ["stream"], ends="size"
    ).drop("stream", "lot")


def _select_blocks(quotas_df: DataFrame, config: MixConfig) -> DataFrame:
    """Select a ``block`` for each allocated slot, using a separate seeded permutation of the blocks that start in each epoch.

    An epoch is one pass over a source. Each is exhausted before the next begins, so no text is
    repeated while unused text remains.
    """
    block_size = config.block_tokens
    epoch_sql = f"won * {block_size} div source_size"
    start_block_sql, end_block_sql = (
        f"(({epoch_sql} + {step}) * source_size + {block_size - 1}) div {block_size}"
        for step in (0, 1)
    )
    permutation_sql = f"CAST(won AS DECIMAL(19)) * {STRIDE} + xxhash64(source, first, {int(config.seed)}L)"
    return (
        quotas_df.withColumn("won", F.expr("explode(sequence(won, won + quota - 1))"))
        .select("*", *named_exprs(first=start_block_sql, beyond=end_block_sql))
        .selectExpr(
            "shard",
            "source",
            f"first + bigint(pmod({permutation_sql}, beyond - first)) AS block",
        )
    )


def _split_at_block_boundaries(
    documents_df: DataFrame, blocks_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Split documents at block boundaries for every epoch that may be needed, and keep the pieces in the selected blocks."""
    block_size = config.block_tokens
    num_epochs_sql = (
        f"least({config.max_repeats}, ceil((target + {block_size}) / source_size) + 1)"
    )
    start_sql = f"greatest(begins, block * {block_size})"
    end_sql = f"least(begins + size, (block + 1) * {block_size})"
    candidates_df = (
        documents_df.where("size > 0 AND target > 0")
        .withColumn("pass", F.expr(f"explode(sequence(0, {num_epochs_sql} - 1))"))
        .withColumn("begins", F.expr("pass * source_size + ends - size"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(begins div {block_size}, (begins + size - 1) div {block_size}))"
            ),
        )
        .select(
            *named_exprs(
                offered="source",
                offset=f"{start_sql} % {block_size}",
                start=f"{start_sql} - begins",
                length=f"{end_sql} - {start_sql}",
            ),
            *("block", "row"),
        )
    )
    join_condition = blocks_df["source"].eqNullSafe(candidates_df["offered"]) & (
        blocks_df["block"] == candidates_df["block"]
    )
    # Force a sort-merge join: Spark would estimate the blocks' size from the quotas they are exploded from and broadcast them.
    pieces_df = blocks_df.join(candidates_df.hint("merge"), join_condition)
    return pieces_df.select(
        "shard", "source", blocks_df["block"], "offset", "row", "start", "length"
    )
