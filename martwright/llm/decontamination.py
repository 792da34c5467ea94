"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so
fixed-length signatures would miss it. Items are therefore partitioned by size, in powers of two,
and each partition has its own sketches, built from the smallest shingle hashes:

- An item's sketch has a few more hashes than the number of shingles that the partition's largest
  item may be missing from a matching document.
- A document's sketch has all its hashes up to the maximum hash of the partitions it is large
  enough to match, so the sketch grows with the document.

The fraction of an item's sketch found in a document's sketch estimates containment, with no false
negatives for pairs that meet the threshold. Candidates are then verified on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, map_slices
from martwright.llm.joins import join_lookup
from martwright.llm.words import HashSequences, hash_normalized_words, shingles
from martwright.operators.skew import lookup_join
from martwright.storage import pin

# A candidate must share this many sketch hashes with an item, or its required overlap if smaller.
EXTRA_SKETCH_HASHES = 3


class _SizePartition(NamedTuple):
    """A size partition's shingle width, minimum required overlap and maximum sketch hash."""

    width: int
    needed: int
    cutoff: int


def find_contamination(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return document-item pairs that share at least ``containment`` of the item's shingles.

    ``items`` has ``item_id`` and ``text`` columns. The result has ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``. Case, punctuation and whitespace
    are ignored, and the shingles may appear anywhere in the document.

    An item shorter than one shingle must match in full. Null texts and texts without words never
    match. Duplicate rows count once, distinct texts with the same ID are each searched, and
    documents with a null ID are skipped.
    """
    threshold = Fraction(containment).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    item_shingles = pin(_item_shingle_sets(items, shingle_words))
    item_sketches = pin(_item_sketches(item_shingles, threshold))
    size_stats = item_sketches.groupBy("width", "size_limit").agg(
        F.min("needed"), F.max("hash")
    )
    partitions = [
        _SizePartition(*row) for row in size_stats.drop("size_limit").collect()
    ]

    doc_sketches = _document_sketches(
        texts.where(F.col("doc_id").isNotNull()), partitions
    )
    candidates = pin(
        join_lookup(
            doc_sketches,
            item_sketches.select("hash", "item", "needed_hits"),
            "hash",
            "inner",
        )
        .groupBy("doc_id", "item", "needed_hits")
        .count()
        .where(F.col("count") >= F.col("needed_hits"))
        .select("doc_id", "item")
    )

    candidate_docs = join_lookup(
        texts, candidates.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    doc_shingles = _document_shingle_sets(
        candidate_docs, sorted({partition.width for partition in partitions})
    )
    size = F.size("shingles").cast("bigint")
    return (
        candidates.join(item_shingles, "item")
        .join(doc_shingles, ["doc_id", "width"])
        .select(
            "doc_id",
            "item_id",
            size.alias("item_shingles"),
            F.size(F.array_intersect("held", "shingles"))
            .cast("bigint")
            .alias("shared_shingles"),
        )
        .where(
            F.col("shared_shingles") >= _min_overlap(F.col("item_shingles"), threshold)
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: float = 0.8
) -> DataFrame:
    """Drop all rows whose ``doc_id`` is flagged by :func:`find_contamination`."""
    contaminated_ids = pin(
        find_contamination(docs, items, containment).select("doc_id").distinct()
    )
    return join_lookup(docs, contaminated_ids, "doc_id", "left_anti")


def _item_shingle_sets(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item with a surrogate key, its shingle width and its shingle set."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = hash_normalized_words(batch["text"])
        return {
            "item_id": batch["item_id"],
            "width": np.minimum(words.sizes, shingle_words),
            "shingles": _signed_shingle_sets(words, shingle_words),
        }

    distinct_items = items.select("item_id", F.col("text").cast("string")).distinct()
    id_type = distinct_items.schema["item_id"].dataType.simpleString()
    item_shingles = map_slices(
        distinct_items,
        shingle_batch,
        f"item_id {id_type}, width bigint, shingles array<bigint>",
    )
    return item_shingles.where(F.col("width") > 0).withColumn(
        "item", F.monotonically_increasing_id()
    )


def _item_sketches(item_shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per item and sketch hash.

    Shingles shared by several items, such as those from a prompt template, are ranked last.
    Otherwise every document containing the phrase would be paired with all of those items.
    """
    size, limit = F.col("size"), F.col("size_limit")
    sketch_size = F.least(
        size, limit - _min_overlap(limit, threshold) + EXTRA_SKETCH_HASHES
    )
    hashes = item_shingles.select(
        "item",
        "width",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("hash"),
    )
    hash_counts = hashes.groupBy("hash").agg(F.count("*").alias("uses"))
    return (
        lookup_join(hashes, hash_counts, "hash", "inner")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("item").orderBy("uses", "hash")),
        )
        .withColumn("size_limit", F.pow(2, F.ceil(F.log2(size))).cast("bigint"))
        .where(F.col("rank") <= sketch_size)
        .withColumn("needed", _min_overlap(size, threshold))
        .withColumn("needed_hits", sketch_size - (size - F.col("needed")))
    )


def _document_sketches(
    texts: DataFrame, partitions: Sequence[_SizePartition]
) -> DataFrame:
    """Return one row per document and sketch hash; each width's longest sketch covers the rest."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = hash_normalized_words(batch["text"])
        doc_ids = []
        sketches = []
        for width in {partition.width for partition in partitions}:
            same_width = [
                partition for partition in partitions if partition.width == width
            ]
            for doc_id, hashes in zip(
                batch["doc_id"].to_pylist(), _signed_shingle_sets(words, width)
            ):
                cutoffs = [
                    partition.cutoff
                    for partition in same_width
                    if partition.needed <= len(hashes)
                ]
                if cutoffs:
                    doc_ids.append(doc_id)
                    sketches.append(
                        hashes[: np.searchsorted(hashes, max(cutoffs), "right")]
                    )
        return {"doc_id": doc_ids, "sketch": sketches}

    doc_sketches = map_slices(
        texts, sketch_batch, "doc_id bigint, sketch array<bigint>"
    )
    return doc_sketches.select("doc_id", F.explode("sketch").alias("hash"))


def _document_shingle_sets(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return each document's full shingle set as ``held``, with one row per shingle width."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = hash_normalized_words(batch["text"])
        return {
            "doc_id": np.tile(batch["doc_id"].to_numpy(), len(widths)),
            "width": np.repeat(widths, batch.num_rows),
            "held": [
                hashes
                for width in widths
                for hashes in _signed_shingle_sets(words, width)
            ],
        }

    return map_slices(
        texts, shingle_batch, "doc_id bigint, width bigint, held array<bigint>"
    )


def _signed_shingle_sets(words: HashSequences, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, sorted as signed integers to match Spark."""
    hashes = shingles(words, width)
    return HashSequences(hashes.values.view(np.int64), hashes.bounds).sets()


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of an item's shingles that a document must contain."""
    return F.ceil(size.cast("bigint") * threshold.numerator / threshold.denominator)
