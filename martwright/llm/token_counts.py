"""Exact token counting that skips BPE merges for pre-tokens that encode to a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, sizes_to_offsets, map_texts
from martwright.llm.tokenizing import ChunkCache
from martwright.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    AnyVocabulary,
    read_vocabulary,
)

# A chunk's two counts are packed into one integer, with the whole-token count in the upper 32 bits.
_WHOLE_TOKEN_FLAG = 2**32


def find_whole_tokens(vocabulary: AnyVocabulary) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token on their own.

    Vocabulary membership is not enough, since the merge rules may split a string differently, so
    each string is run through the model once.
    """
    merge = vocabulary.merge
    return frozenset(
        string for string in vocabulary.strings() if len(merge(string)) == 1
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` BPE JSON file, a ``sentencepiece`` ``.model``, or a
    ``.tiktoken`` ranks file, which uses ``pattern`` for pre-tokenization. ``n_tokens`` matches that
    library's count for the full text without adding special tokens; only ``tokenizers`` recognizes
    special token strings inside the text. ``n_whole_tokens`` counts the pre-tokens in the set from
    :func:`find_whole_tokens`, which is computed before the job starts.

    Null or empty text has zero bytes and zero tokens. Every row is counted, regardless of its id.
    """
    vocabulary = read_vocabulary(tokenizer_file, pattern)
    whole_tokens = find_whole_tokens(vocabulary)
    cache = ChunkCache(
        docs.sparkSession,
        lambda chunks: _count_chunks(chunks, vocabulary, whole_tokens),
    )

    def count_batch(texts: pa.StringArray) -> Columns:
        chunks = vocabulary.chunks(texts)
        counts = np.array(cache.look_up(chunks.distinct), np.int64)[chunks.order]
        n_whole, n_merged = np.divmod(
            np.diff(sizes_to_offsets(counts)[chunks.bounds]), _WHOLE_TOKEN_FLAG
        )
        return {"n_tokens": n_whole + n_merged, "n_whole_tokens": n_whole}

    counts = map_texts(
        F.col("text"), count_batch, "n_tokens bigint, n_whole_tokens bigint"
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes")
    with_counts = docs.select("doc_id", n_bytes, counts.alias("counts"))
    return with_counts.select("doc_id", "n_bytes", "counts.*")


def _count_chunks(
    chunks: list[str], vocabulary: AnyVocabulary, whole_tokens: frozenset[str]
) -> list[int]:
    merge = vocabulary.merge

    def count_chunk(chunk: str) -> int:
        pre_tokens = vocabulary.pre_tokens(chunk)
        if pre_tokens is None:
            return len(vocabulary.tokenizer.encode(chunk, add_special_tokens=False))
        return sum(
            [
                _WHOLE_TOKEN_FLAG if part in whole_tokens else len(merge(part))
                for part in pre_tokens
            ]
        )

    return list(map(count_chunk, chunks))
