"""Training sequence packing using shortest-pack-first histogram packing.

The algorithm is from Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination" (2021). Only the histogram, one row per length, is collected to the driver.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, sizes_to_offsets, map_slices
from martwright.llm.tokenizing import ChunkCache, Vocabulary
from martwright.session import create_literal_df
from martwright.storage import pin

ID_BYTES = 4

# Target size and maximum number of the salted groups used to rank pieces of the same length.
RANK_GROUP_PIECES, MAX_RANK_GROUPS = 256, 200_000

# The (length, repeat count) pairs that make up a sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, repeats bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``start`` offset in the document, a ``length``, the document's
    total ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text produces only the end id. Every row is a separate document, regardless of its id.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file)
    cache = ChunkCache(
        docs.sparkSession, lambda chunks: _encode_chunks(chunks, vocabulary)
    )
    end_bytes = pack("<I", end_id)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        chunks = vocabulary.chunks(batch["text"])
        encoded = pa.array(cache.look_up(chunks.distinct), pa.large_binary()).take(
            chunks.order
        )
        _, offsets, data = encoded.buffers()
        doc_offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1)[
            chunks.bounds
        ].tolist()
        pieces = []
        for doc_id, low, high in zip(
            batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
        ):
            ids = data[low:high].to_pybytes() + end_bytes
            doc_tokens = len(ids) // ID_BYTES
            for start in range(0, doc_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                pieces.append(
                    (doc_id, start, len(piece) // ID_BYTES, doc_tokens, piece)
                )
        return dict(
            zip(("doc_id", "start", "length", "doc_tokens", "ids"), zip(*pieces))
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(texts, tokenize_batch, schema)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are processed longest first and added to the packs with the most free space, handling
    all packs with the same pattern at once. Pieces that don't fit start new packs, each holding as
    many of that length as possible. Each length adds at most three patterns, regardless of count.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            assigned = min(count, remaining)
            heapq.heappush(
                packs,
                (pack_length + length, _extend_pattern(pattern, length), assigned),
            )
            if assigned < count:
                heapq.heappush(packs, (pack_length, pattern, count - assigned))
            remaining -= assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (length * repeats, ((length, repeats),), count))
    patterns: Counter[PackingPattern] = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return patterns


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0, are filled contiguously from offset 0, and hold at most
    ``capacity`` tokens. Other columns are preserved; any with the two new names are overwritten.
    Rows of equal length are ordered by a hash of ``order_by`` and then by its values, so the result
    does not depend on partitioning. Duplicate rows each get their own slot. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("bigint")
    sort_key = F.struct(*order_by).alias("order")
    df = pin(pieces).select(length, sort_key, F.struct("*").alias("piece"))
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # At most 3 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = create_literal_df(
        spark,
        list(_generate_slots(shortest_pack_first(histogram, capacity))),
        _SLOT_SCHEMA,
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("repeats")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("repeats") * length
    packed_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _rank_within_length(df, histogram)
        .join(F.broadcast(slots), "length")
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, capacity * ID_BYTES, F.lit(pack("<I", pad_id)))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _encode_chunks(chunks: list[str], vocabulary: Vocabulary) -> list[bytes]:
    tokenize = vocabulary.tokenizer.model.tokenize
    ids = []
    offsets = [0]
    for chunk, pre_tokens in zip(chunks, map(vocabulary.pre_tokens, chunks)):
        if pre_tokens is None:
            ids += vocabulary.tokenizer.encode(chunk, add_special_tokens=False).ids
        else:
            ids += [token.id for part in pre_tokens for token in tokenize(part)]
        offsets.append(len(ids) * ID_BYTES)
    encoded = np.array(ids, "<u4").tobytes()
    return [encoded[start:end] for start, end in pairwise(offsets)]


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, repeats = pattern[-1]
    if last_length == length:
        return (*pattern[:-1], (length, repeats + 1))
    return (*pattern, (length, 1))


def _generate_slots(patterns: Mapping[PackingPattern, int]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequences = sizes_to_offsets(
        np.array(list(patterns.values()), np.int64)
    ).tolist()
    for (pattern, count), first_sequence in zip(patterns.items(), first_sequences):
        offset = 0
        for length, repeats in pattern:
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + count * repeats,
                "repeats": repeats,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += count * repeats
            offset += length * repeats


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank rows from 0 within each length, salting frequent lengths to avoid skew."""
    salt_counts = [
        {
            "length": length,
            "salts": min(math.ceil(count / RANK_GROUP_PIECES), MAX_RANK_GROUPS),
        }
        for length, count in histogram.items()
    ]
    salt_lookup = create_literal_df(
        df.sparkSession, salt_counts, "length bigint, salts bigint"
    )
    salt = F.pmod(F.xxhash64("order"), F.col("salts"))
    salted = df.join(F.broadcast(salt_lookup), "length").withColumn("salt", salt)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_sizes = salted.groupBy("length", "salt").count()
    offsets = group_sizes.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    rank = F.col("before") + rank_in_group - 1
    return salted.join(offsets, ["length", "salt"]).withColumn("rank", rank)
