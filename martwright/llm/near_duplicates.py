"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by a
:class:`HammingIndex`, and every pair within its radius is covered without enumerating all the
pairs in a bucket:

1. Each document is compared with the most central document of its buckets. This connects most of
   a near-duplicate group with one comparison per member.
2. Only members still in different components are then compared, in tiles of bounded size, and
   each is verified against its nearest neighbour. Buckets with a single component are skipped.
3. Among the members that had any candidate match, the remaining cross-component pairs are
   verified too.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martwright.llm.batches import Columns, map_slices
from martwright.llm.hamming import (
    SYMBOL_DTYPE,
    HammingIndex,
    fold_parities,
    parity_bits,
)
from martwright.llm.joins import join_lookup, prune_singleton_keys
from martwright.llm.words import shingles, hash_whitespace_tokens
from martwright.operators.components import connected_components
from martwright.operators.skew import lookup_join
from martwright.storage import pin, pinned

# Target number of blocks per bucket, subject to the minimum and maximum block size.
BLOCKS_PER_BUCKET = 24
MIN_BLOCK_DOCUMENTS = 128
MAX_BLOCK_DOCUMENTS = 2048


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. A component's id is its smallest document id, and that document is kept. Words
    are split on ASCII whitespace, with A-Z lowercased. A pair exactly at the threshold falls
    outside the index radius with probability at most ``miss_rate``; more similar pairs are missed
    far less often.

    A text shorter than a shingle counts as one shingle. Null or blank text has no shingles and is
    never linked. Rows that share an id are treated as one document with the edges of all its texts.
    A row with a null id has no component and is kept.
    """
    index = HammingIndex.for_similarity(similarity, miss_rate)
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    component = F.coalesce("root", "doc_id")
    is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
    with pinned(_compute_sketches(texts, index, shingle_words)) as sketches:
        eligible = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        dedup_aggs = F.min("doc_id").alias("node"), F.first("signature").alias(
            "signature"
        )
        with pinned(eligible.groupBy("digest").agg(*dedup_aggs)) as representatives:
            assignments = pin(
                _assign_bucket_centres(_bucket_members(representatives, index))
            )
            candidate_ids = pin(
                assignments.select(F.col("node").alias("doc_id")).distinct()
            )
            candidates = join_lookup(texts, candidate_ids, "doc_id", "left_semi")
            with pinned(_describe(candidates, index, shingle_words)) as features:
                edges = _find_spanning_edges(assignments, features, index, threshold)
            exact_match_edges = eligible.join(representatives, "digest").select(
                "node", "doc_id"
            )
            roots = connected_components(edges.union(exact_match_edges))
        labelled = sketches.join(roots, F.col("doc_id") == F.col("node"), "left")
        return pin(
            labelled.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, deduplicated on id and text."""
    id_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    affected_ids = pin(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    repeated_id_docs = join_lookup(
        docs, affected_ids.where("kept"), "doc_id", "left_semi"
    )
    unaffected_docs = join_lookup(docs, affected_ids, "doc_id", "left_anti")
    return unaffected_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(
    texts: DataFrame, index: HammingIndex, shingle_words: int
) -> DataFrame:
    """Compute the size, digest and MinHash signature of each text's shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        hashes = shingles(hash_whitespace_tokens(batch["text"]), shingle_words)
        shingle_sets = hashes.sets()
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
            "digest": [xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            "signature": [row.tobytes() for row in index.signatures(hashes)],
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return map_slices(texts, sketch_batch, schema)


def _describe(texts: DataFrame, index: HammingIndex, shingle_words: int) -> DataFrame:
    """Compute comparison features for the few documents that share a bucket."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        hashes = shingles(hash_whitespace_tokens(batch["text"]), shingle_words)
        shingle_sets = hashes.sets()
        return {
            "node": batch["doc_id"],
            "size": [len(shingle_set) for shingle_set in shingle_sets],
            "signature": [row.tobytes() for row in index.signatures(hashes)],
            "parity": [parity_bits(shingle_set) for shingle_set in shingle_sets],
            "shingles": [shingle_set.view(np.int64) for shingle_set in shingle_sets],
        }

    schema = "node bigint, size bigint, signature binary, parity binary, shingles array<bigint>"
    return map_slices(texts.distinct(), featurize_batch, schema)


def _bucket_members(docs: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``key``, ``node`` and ``bucket_size`` for buckets with more than one member."""

    def explode_keys(batch: pa.RecordBatch) -> Columns:
        keys = index.keys(_to_signature_matrix(batch["signature"]))
        return {
            "key": keys.ravel(),
            "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
        }

    entries = map_slices(
        docs.select("node", "signature"), explode_keys, "key bigint, node bigint"
    )
    collisions = pin(prune_singleton_keys(entries, "key", "node"))
    bucket_sizes = collisions.groupBy("key").agg(F.count("*").alias("bucket_size"))
    return lookup_join(
        collisions, bucket_sizes.where(F.col("bucket_size") > 1), "key", "inner"
    )


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with each ``centre`` of its buckets.

    ``keys`` lists the node's buckets with that centre, and ``company`` is their total size. A
    bucket's centre is the member whose own buckets have the largest total size.
    """
    members = pin(members)
    total_size = F.sum("bucket_size").alias("company")
    centres = (
        members.join(members.groupBy("node").agg(total_size), "node")
        .groupBy("key")
        .agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    )
    with_centres = lookup_join(members, centres, "key", "inner")
    return with_centres.groupBy("centre", "node").agg(
        F.collect_list("key").alias("keys"), total_size
    )


def _pairs_with_centres(assignments: DataFrame) -> DataFrame:
    """Pair each document with the most frequent centre of its buckets, other than itself."""
    best_centre = F.max_by("centre", F.struct(F.size("keys"), "centre")).alias(
        "neighbour"
    )
    return (
        assignments.where(F.col("node") != F.col("centre"))
        .groupBy("node")
        .agg(best_centre)
    )


def _merge_buckets(assignments: DataFrame) -> DataFrame:
    """Return bucket members by ``key``, merging a centre's buckets if that saves comparisons.

    Near-duplicates share dozens of keys and would otherwise be compared once per key.
    """
    should_merge = F.pow(F.count("*"), 2) <= F.sum(F.col("company").cast("double"))
    centres = pin(assignments.groupBy("centre").agg(should_merge.alias("is_merged")))
    keys = F.when(F.col("is_merged"), F.array("centre")).otherwise(F.col("keys"))
    with_merge_flag = join_lookup(assignments, centres, "centre", "inner")
    return with_merge_flag.select(F.explode(keys).alias("key"), "node")


def _find_spanning_edges(
    assignments: DataFrame,
    features: DataFrame,
    index: HammingIndex,
    threshold: Fraction,
) -> DataFrame:
    """Find enough verified edges to form the same components as all edges within the radius."""
    edges = pin(_verify_pairs(_pairs_with_centres(assignments), features, threshold))
    members = pin(_merge_buckets(assignments))
    for nearest_only in (True, False):
        tiles = _assign_cross_component_tiles(
            members, pin(connected_components(edges)), features
        )
        pairs = pin(_find_candidate_pairs(tiles, index, threshold, nearest_only))
        if pairs.isEmpty():
            break
        endpoints = F.least("node", "neighbour"), F.greatest("node", "neighbour")
        distinct_pairs = pairs.select(*endpoints).toDF("node", "neighbour").distinct()
        edges = edges.union(pin(_verify_pairs(distinct_pairs, features, threshold)))
        members = pairs.select("key", "node").distinct()
    return edges


def _assign_cross_component_tiles(
    members: DataFrame, roots: DataFrame, features: DataFrame
) -> DataFrame:
    """Assign each bucket's members to tiles so that every cross-component pair shares a tile.

    Members are hashed into blocks, and a tile is a pair of blocks. The bucket's largest component
    gets the last blocks, which are paired with the other blocks but not with each other.
    """
    labelled = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )

    def count_blocks(doc_count: Column) -> Column:
        block_size = F.greatest(
            F.sum("count") / BLOCKS_PER_BUCKET, F.lit(MIN_BLOCK_DOCUMENTS)
        )
        return F.ceil(doc_count / F.least(block_size, F.lit(MAX_BLOCK_DOCUMENTS)))

    mixed_buckets = pin(
        labelled.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("main_root"),
            count_blocks(F.max("count")).alias("main_blocks"),
            count_blocks(F.sum("count") - F.max("count")).alias("other_blocks"),
        )
        .where(F.col("other_blocks") > 0)
    )
    n_main = F.col("main_blocks")
    n_other = F.col("other_blocks")
    block = F.col("block")
    is_main = F.col("root") == F.col("main_root")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    return (
        labelled.join(mixed_buckets, "key")
        .join(features.drop("shingles"), "node")
        .withColumns({"block": block_id, "partner": F.explode(partner_blocks)})
        .select(
            "key",
            F.least(block, "partner").alias("low_block"),
            F.greatest(block, "partner").alias("high_block"),
            *("block", "node", "root", "size", "signature", "parity"),
        )
    )


def _find_candidate_pairs(
    tiles: DataFrame, index: HammingIndex, threshold: Fraction, nearest_only: bool
) -> DataFrame:
    """Find pairs within the index radius, pruning those that parity bits prove too dissimilar.

    With ``nearest_only``, each member is the ``node`` of at most one pair per tile.
    """
    # The symmetric difference of similar sets is at most this fraction of their combined size.
    numerator, denominator = ((1 - threshold) / (1 + threshold)).as_integer_ratio()

    def compare_tile(group_key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        key, low_block, high_block = (part.as_py() for part in group_key)
        blocks, nodes, roots, sizes = (
            tile[column].to_numpy() for column in ("block", "node", "root", "size")
        )
        signatures = _to_signature_matrix(tile["signature"])
        parities = fold_parities(tile["parity"].to_pylist())
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        # Lower bound on how far each pair exceeds the allowed difference; positive means pruned.
        excess = np.ones((len(left), len(right)), np.int64)
        for row, i in zip(excess, left):
            in_radius = (signatures[right] != signatures[i]).sum(axis=1) <= index.radius
            is_candidate = in_radius & (roots[right] != roots[i])
            candidates = right[is_candidate]
            min_diff = np.bitwise_count(parities[candidates] ^ parities[i]).sum(
                1, np.int64
            )
            row[is_candidate] = (
                min_diff * denominator - (sizes[candidates] + sizes[i]) * numerator
            )
        sources, targets = _choose_pairs(
            excess, nodes[left], nodes[right], nearest_only
        )
        return pa.table(
            {"key": np.full(len(sources), key), "node": sources, "neighbour": targets}
        )

    by_tile = tiles.groupBy("key", "low_block", "high_block")
    return by_tile.applyInArrow(
        compare_tile, "key bigint, node bigint, neighbour bigint"
    )


def _choose_pairs(
    excess: np.ndarray, left: np.ndarray, right: np.ndarray, nearest_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return all unpruned pairs or, with ``nearest_only``, the best per member on either side."""
    rows, columns = np.nonzero(excess <= 0)
    if not (nearest_only and len(rows)):
        return left[rows], right[columns]
    rows = np.unique(rows)
    columns = np.unique(columns)
    neighbours = (
        right[excess[rows].argmin(axis=1)],
        left[excess[:, columns].argmin(axis=0)],
    )
    return np.concatenate([left[rows], right[columns]]), np.concatenate(neighbours)


def _verify_pairs(
    pairs: DataFrame, features: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
    left = features.select("node", F.col("shingles").alias("ours"))
    right = features.select(
        F.col("node").alias("neighbour"), F.col("shingles").alias("theirs")
    )
    overlap = F.size(F.array_intersect("ours", "theirs")).cast("bigint")
    total_size = F.size("ours").cast("bigint") + F.size("theirs")
    numerator, denominator = threshold.as_integer_ratio()
    joined = pairs.join(left, "node").join(right, "neighbour")
    return joined.where(
        overlap * (numerator + denominator) >= total_size * numerator
    ).select("node", "neighbour")


def _to_signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), SYMBOL_DTYPE).reshape(
        len(column), -1
    )
