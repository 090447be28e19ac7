"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning, and exact verification.

Texts with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
Nodes that match in a band share a *bucket*, and buckets are split into *tiles* of bounded size.
Candidate pairs exist only within a tile's task, which emits just enough edges to connect its nodes.

A large bucket is nearly always a single large component. Its nodes are first compared only within
their own tiles, which is enough to connect such a component. Every node outside the bucket's largest
component is then compared with the whole bucket, so that no edge between two components is missed.

Pages generated from one template fill large buckets without being near duplicates. Before such a
bucket is compared, an exact bound prunes pairs with too many shingles unique to their own component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from halfstar.functions.expressions import named_exprs
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_text_hash,
    isolate_columns,
)
from halfstar.llm.minhash import BAND_HASHES, SimilarityConfig, filter_candidate_pairs
from halfstar.llm.sieve import filter_by_keys
from halfstar.llm.words import lengths_to_offsets, group_blocks, row_blocks
from halfstar.operators.graph import label_connected_components
from halfstar.operators.joins import lookup_join, salted_join
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_cleanup,
)

DEFAULT_SIMILARITY = SimilarityConfig()
# Two nodes in a tile are compared unless they have the same label or the same side.
TILE = ["tile", "band", "node", "label", "side"]
TILE_NODES = 256
# One in this many nodes is also assigned to a second tile of its bucket, which connects the tiles.
BRIDGE_EVERY = 8
# Above this many chunks outside a bucket's largest component, pruning its nodes is cheaper than comparing them.
CROWDED_ABOVE = 8
# Sentinel label for nodes that cannot match each other, so that comparisons between them are skipped.
ALOOF = -1


class TextLookup:
    """Looks up texts by document key, returning each text once even if its row is duplicated."""

    def __init__(self, docs: DataFrame) -> None:
        self.rows = with_text_hash(docs).selectExpr(
            "bigint(doc_id) AS doc_id", "text_hash", "text"
        )
        # Checking for duplicate ids is far cheaper than shuffling texts for an unnecessary deduplication.
        self.repeat_an_id = (
            docs.groupBy("doc_id").count().where("count > 1").count() > 0
        )

    def fetched_for(self, keys_df: DataFrame) -> DataFrame:
        """Add ``text`` to materialized, distinct rows with a document key. Other materialized texts are not shuffled."""
        rows = filter_by_keys(self.rows, keys_df.select(DOCUMENT_KEY), null_safe=True)
        return self.once(join_by_document(rows, keys_df, "inner"))

    def once(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows caused by repeated documents, deduplicating map-side first."""
        return df.distinct() if self.repeat_an_id else df


@isolate_columns("doc_id", "text")
def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Cluster documents into connected components of near duplicates, as defined by ``similarity``.

    A to Z are lower-cased and words are split on ASCII whitespace. A null or empty text has an empty
    shingle set and matches nothing, and long texts are not truncated. Null ids sort last. Rows that
    tie for a component's smallest id are all kept. See :mod:`halfstar.llm.corpus` for how other edge
    cases in rows and columns are handled.

    :param tile_nodes: target number of a bucket's nodes per tile. It affects only the execution plan.
    :return: ``docs`` with the shingle set size as ``n_shingles``, the component's smallest id as
        ``component_id``, and a ``kept`` flag that is true where that id is the document's own.
    """
    return (
        join_by_document(
            with_text_hash(docs),
            _cluster_documents(TextLookup(docs), similarity, tile_nodes),
        )
        .fillna(0, ["n_shingles"])
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
        .drop("text_hash")
    )


@isolate_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, deduplicated and with the columns of ``docs``."""
    texts = TextLookup(docs)
    duplicates = _cluster_documents(texts, similarity, TILE_NODES).where(
        "component_id IS NOT NULL AND NOT doc_id <=> component_id"
    )
    retained_docs = filter_by_keys(
        with_text_hash(docs),
        materialize(duplicates.select(DOCUMENT_KEY)),
        "left_anti",
        null_safe=True,
    )
    return (
        retained_docs.dropDuplicates(DOCUMENT_KEY)
        if texts.repeat_an_id
        else retained_docs
    ).select(docs.columns)


def _cluster_documents(
    texts: TextLookup, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each document with words. The id is null for singletons."""
    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary"
    sketches = materialize(
        texts.rows.mapInArrow(
            partial(_compute_signatures, similarity=similarity), schema
        )
    )
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(
            *named_exprs(
                first_id="min(doc_id)",
                copies="count(*)",
                example="min(struct(doc_id, text_hash, signature))",
            )
        )
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "digest",
            "first_id",
            "copies",
            "example.*",
        )
    )
    labels = _label_components(nodes, texts, similarity, tile_nodes)

    non_singletons = nodes.join(labels, "node", "left").where(
        "label IS NOT NULL OR copies > 1"
    )
    labelled = materialize(
        non_singletons.selectExpr(
            "digest", "first_id", "coalesce(label, node) AS label"
        )
    )
    component_ids = materialize(
        labelled.groupBy("label").agg(*named_exprs(component_id="min(first_id)"))
    )
    components = salted_join(labelled, component_ids, "label").select(
        "digest", "component_id"
    )
    return texts.once(
        salted_join(sketches, components, "digest").select(
            *DOCUMENT_KEY, "n_shingles", "component_id"
        )
    )


def _label_components(
    nodes: DataFrame, texts: TextLookup, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` that has an edge."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_signatures = _by_tile(
            tiles.select(TILE).join(
                nodes.select("node", *DOCUMENT_KEY, "signature"), "node"
            )
        )
        candidates, metrics = materialize_with_metrics(
            with_signatures.mapInArrow(
                partial(_prune_candidates, similarity=similarity),
                with_signatures.schema,
            ),
            rows="count(*)",
        )
        # Fetch texts only after pruning, and once per tile rather than once per pair.
        with_texts = texts.fetched_for(
            candidates if metrics["rows"] else candidates.limit(0)
        )
        return _by_tile(with_texts).mapInArrow(
            partial(_verify_candidates, similarity=similarity), "a bigint, b bigint"
        )

    members = (
        nodes.selectExpr(
            "node", "signature", f"explode(sequence(0, {similarity.bands - 1})) AS band"
        )
        .withColumn(
            "bucket",
            expr(
                f"xxhash64(band, substring(signature, band * {BAND_HASHES} + 1, {BAND_HASHES}))"
            ),
        )
        .drop("signature")
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(*named_exprs(size="count(*)")).where("size > 1")
    )
    bucket_sizes, metrics = materialize_with_metrics(
        bucket_sizes, largest="coalesce(max(size), 0)"
    )
    members = materialize(salted_join(members, bucket_sizes, "bucket", "inner"))
    labels = label_connected_components(
        find_edges(_assign_initial_tiles(members, tile_nodes))
    )
    if metrics["largest"] <= tile_nodes:
        return labels

    large_buckets = members.where(f"size > {tile_nodes}").join(labels, "node", "left")
    large_buckets = materialize(
        large_buckets.withColumn("label", coalesce("label", "node"))
    )
    mixed, max_other_chunks = _find_mixed_buckets(large_buckets, tile_nodes)
    if max_other_chunks > CROWDED_ABOVE:
        crowded = mixed.where(f"other_chunks > {CROWDED_ABOVE}").select("bucket")
        large_buckets = materialize_and_cleanup(
            nodes.sparkSession,
            partial(
                _prune_crowded_buckets, large_buckets, crowded, nodes, texts, similarity
            ),
        )
        mixed, max_other_chunks = _find_mixed_buckets(large_buckets, tile_nodes)
    if not max_other_chunks:
        return labels
    edges, metrics = materialize_with_metrics(
        find_edges(_crossing_tiles(large_buckets, mixed)), links="count(*)"
    )
    return (
        label_connected_components(edges.union(labels.select("node", "label")))
        if metrics["links"]
        else labels
    )


def _assign_initial_tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    primary_chunk, bridge_chunk = (
        f"pmod(xxhash64(node, bucket, {salt}), ceil(size / {tile_nodes}))"
        for salt in (1, 2)
    )
    chunks = f"array_distinct(array({primary_chunk}, if(xxhash64(node, bucket) % {BRIDGE_EVERY} = 0, {bridge_chunk}, {primary_chunk})))"
    chunked = members.withColumn("chunk", expr(f"explode({chunks})"))
    return chunked.selectExpr(
        "xxhash64(bucket, chunk) AS tile",
        "band",
        "node",
        "node AS label",
        "node AS side",
    )


def _find_mixed_buckets(members: DataFrame, tile_nodes: int) -> tuple[DataFrame, int]:
    """Return the buckets that span several components, and the maximum of their ``other_chunks``.

    Each bucket has its chunk counts inside and outside its largest (``main``) component.
    """
    mixed = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            *named_exprs(
                main="max_by(label, struct(count, label))",
                main_chunks=f"ceil(max(count) / {tile_nodes})",
                other_chunks=f"ceil((sum(count) - max(count)) / {tile_nodes})",
            )
        )
        .where("other_chunks > 0")
    )
    mixed, metrics = materialize_with_metrics(
        mixed, most="coalesce(max(other_chunks), 0)"
    )
    return mixed, metrics["most"]


def _prune_crowded_buckets(
    members: DataFrame,
    crowded: DataFrame,
    nodes: DataFrame,
    texts: TextLookup,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop the ``members`` of ``crowded`` buckets that cannot match another component in their bucket.

    The intersection of two nodes from different components contains only shingles shared across
    components. Their union contains all of one node plus the other's unshared shingles. Two nodes
    therefore cannot match if each would miss the Jaccard threshold against a node with the same
    shingle counts as itself; such nodes are labelled :data:`ALOOF`.
    """
    crowded_members = materialize(lookup_join(members, crowded, "bucket", "left_semi"))
    node_keys = (
        crowded_members.select("node", "label")
        .distinct()
        .join(nodes.select("node", *DOCUMENT_KEY), "node")
    )
    node_texts = texts.fetched_for(node_keys).select("node", "label", "text")
    schema = "node bigint, label bigint, shingles array<bigint>"
    shingle_sets = materialize(
        node_texts.mapInArrow(partial(_list_shingles, similarity=similarity), schema)
    )
    node_shingles = shingle_sets.selectExpr(
        "node", "label", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(*named_exprs(common="min(label) < max(label)"))
        .where("common")
    )
    shingle_counts = (
        lookup_join(node_shingles, shared_shingles, "shingle")
        .groupBy("node")
        .agg(*named_exprs(total="count(*)", shared="count(common)"))
    )
    with_counts = materialize(crowded_members.join(shingle_counts, "node"))
    min_unshared = materialize(
        with_counts.groupBy("bucket").agg(
            *named_exprs(fewest_unshared="min(total - shared)")
        )
    )
    can_meet_threshold = (
        f"100 * shared >= {similarity.min_percent} * (total + fewest_unshared)"
    )
    label = expr(
        f"if(100 * shared >= {similarity.min_percent} * (2 * total - shared), label, {ALOOF})"
    )
    candidates = lookup_join(with_counts, min_unshared, "bucket", "inner").where(
        can_meet_threshold
    )
    candidates = candidates.withColumn("label", label).select(members.columns)
    return lookup_join(members, crowded, "bucket", "left_anti").unionByName(candidates)


def _crossing_tiles(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Build tiles that pair each chunk outside a bucket's largest component with every chunk of the bucket."""
    chunk = "if(label = main, other_chunks + pmod(xxhash64(node), main_chunks), pmod(xxhash64(node), other_chunks))"
    return (
        salted_join(members, mixed, "bucket", "inner")
        .withColumn("chunk", expr(chunk))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0L, other_chunks + if(label = main, 0, main_chunks) - 1))"
            ),
        )
        .withColumn(
            "tile",
            expr("xxhash64(bucket, least(chunk, partner), greatest(chunk, partner))"),
        )
        .withColumn("side", expr("if(chunk = partner, node, chunk)"))
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "node")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit digest and MinHash signature of every non-empty shingle set."""
    for block in row_blocks(batches):
        shingle_sets = similarity.shingle_sets(block["text"])
        sizes = np.array(list(map(len, shingle_sets)))
        sketches = {
            "n_shingles": sizes,
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "signature": list(map(bytes, similarity.signatures(shingle_sets))),
        }
        yield pa.record_batch(
            {**{name: block[name] for name in DOCUMENT_KEY}, **sketches}
        ).filter(sizes > 0)


def _list_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        shingle_sets = similarity.shingle_sets(block["text"])
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        yield block.drop_columns("text").append_column("shingles", shingles)


def _generate_candidate_pairs(
    block: pa.RecordBatch, min_matches: dict[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs of all tiles in a block: adjacent rows first, then rows two apart, and so on."""
    tiles, bands, _, labels, sides = (block[name].to_numpy() for name in TILE)
    signatures = np.frombuffer(
        b"".join(block["signature"].to_pylist()), np.uint8
    ).reshape(len(block), -1)
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - np.arange(
        1, len(block) + 1
    )
    for distance in range(1, remaining_in_tile.max() + 1):
        left = np.flatnonzero(remaining_in_tile >= distance)
        left = left[
            (labels[left] != labels[left + distance])
            & (sides[left] != sides[left + distance])
        ]
        yield filter_candidate_pairs(
            signatures, left, left + distance, bands, min_matches
        )


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to at least one pair that passes the sequential test."""
    min_matches = similarity.least_matches()
    for block in group_blocks(batches, "tile", "signature"):
        is_candidate = np.zeros(len(block), bool)
        for left, right in _generate_candidate_pairs(block, min_matches):
            is_candidate[left] = is_candidate[right] = True
        yield block.filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets of candidate pairs not yet connected, and emit each node's edge to its root."""
    min_matches = similarity.least_matches()
    for block in group_blocks(batches, "tile", "text"):
        nodes, first_rows, node_indices = np.unique(
            block["node"].to_numpy(), return_index=True, return_inverse=True
        )
        shingle_sets = similarity.shingle_sets(block["text"].take(first_rows))
        roots = np.arange(len(nodes))
        for left, right in _generate_candidate_pairs(block, min_matches):
            left = node_indices[left]
            right = node_indices[right]
            disconnected = roots[left] != roots[right]
            for i, j in zip(
                left[disconnected].tolist(), right[disconnected].tolist(), strict=True
            ):
                low, high = sorted((roots[i], roots[j]))
                if low != high and similarity.linked(shingle_sets[i], shingle_sets[j]):
                    roots[roots == high] = low
        yield pa.record_batch({"a": nodes[roots], "b": nodes}).filter(
            nodes[roots] != nodes
        )
