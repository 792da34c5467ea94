"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martwright.llm.batches import sizes_to_offsets, expand_ranges

STEM_LENGTH = 6

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashSequences:
    """One hash sequence per text. The hashes for text i are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct hashes in ascending order."""
        return [
            _sorted_unique(self.values[start:end])
            for start, end in pairwise(self.bounds)
        ]

    def least(self) -> np.ndarray:
        """Return each text's minimum hash, or 0 if it has none."""
        non_empty = self.sizes > 0
        min_hashes = np.zeros(len(non_empty), self.values.dtype)
        min_hashes[non_empty] = np.minimum.reduceat(
            self.values, self.bounds[:-1][non_empty]
        )
        return min_hashes


def hash_whitespace_tokens(texts: pa.StringArray) -> HashSequences:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    return _hash_words(pc.ascii_lower(texts), lambda tokens: [tokens])


def hash_normalized_words(texts: pa.StringArray) -> HashSequences:
    """Hash whitespace-delimited words, lowercased and reduced to letters, marks and digits."""
    return _hash_words(texts, lambda tokens: [_normalize_words(tokens)])


def hash_stems_and_words(texts: pa.StringArray) -> HashSequences:
    """Hash normalized words, preceding each long word with a prefix stem to match inflections."""

    def get_forms(tokens: pa.StringArray) -> list[pa.StringArray]:
        words = _normalize_words(tokens)
        prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, "-", "")
        return [
            pc.if_else(pc.greater(pc.utf8_length(words), STEM_LENGTH), stems, ""),
            words,
        ]

    return _hash_words(texts, get_forms)


def shingles(words: HashSequences, width: int) -> HashSequences:
    """Hash each ``width``-word shingle. Shorter texts yield one shingle; empty texts yield none."""
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    sizes = words.sizes
    starts = words.bounds[:-1]
    num_words = len(words.values)
    hashes = np.zeros(num_words, np.uint64)
    short_text_hashes = np.zeros(len(sizes), np.uint64)
    for length in range(1, width + 1):
        hashes = (hashes ^ padded[length - 1 : length - 1 + num_words]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        short_text_hashes[sizes == length] = hashes[starts[sizes == length]]
    is_short = (sizes > 0) & (sizes < width)
    hashes[starts[is_short]] = short_text_hashes[is_short]
    counts = np.maximum(sizes - width + 1, is_short)
    return HashSequences(
        hashes[expand_ranges(starts, counts)], sizes_to_offsets(counts)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _normalize_words(tokens: pa.StringArray) -> pa.StringArray:
    lowered = pc.utf8_lower(tokens)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(lowered, needs_cleaning, cleaned)


def _hash_words(
    texts: pa.StringArray, get_forms: Callable[[pa.StringArray], list[pa.StringArray]]
) -> HashSequences:
    """Map each word to the hashes of its non-empty forms, hashing each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    forms = get_forms(words.dictionary)
    indices = words.indices.to_numpy()
    hashes = np.zeros((len(words.dictionary), len(forms)), np.uint64)
    for column, form in enumerate(forms):
        non_empty = pc.binary_length(form).to_numpy() > 0
        form_bytes = (
            form.filter(non_empty).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes[non_empty, column] = np.fromiter(
            map(xxh3_64_intdigest, form_bytes), np.uint64
        )
    values = hashes.take(indices, axis=0).ravel()
    empty_idx = np.flatnonzero(values == 0)
    starts = len(forms) * word_lists.offsets.to_numpy().astype(np.int64)
    return HashSequences(
        np.delete(values, empty_idx), starts - np.searchsorted(empty_idx, starts)
    )
