"""b-bit MinHash signatures, and bucket keys on which close signatures are guaranteed to collide.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012); the signatures follow Li and König, "b-bit minwise hashing" (2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

from martwright.llm.words import HashSequences

# Each MinHash value is truncated to its low 16 bits to form one signature symbol.
SYMBOL_DTYPE = np.uint16
MAX_SYMBOLS = 256
MAX_CHUNK_WIDTH = 6


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks * width`` symbols, allowing ``errors`` per chunk.

    Two signatures that differ in at most :attr:`radius` symbols have, by the pigeonhole principle,
    a chunk in which at most ``errors`` symbols differ. Each way of masking that many positions in
    a chunk yields a key from the remaining symbols, so the two signatures share a key.
    """

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> HammingIndex:
        """Return the most selective index that meets ``miss_rate`` for pairs at ``similarity``."""
        for width in range(MAX_CHUNK_WIDTH, 1, -1):
            for chunks in range(1, MAX_SYMBOLS // width + 1):
                index = cls(chunks, width)
                if index.chance_beyond_radius(similarity) <= miss_rate:
                    return index
        raise ValueError(
            f"no index finds pairs of similarity {similarity} that reliably"
        )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def chance_beyond_radius(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        return sum(
            math.comb(self.symbols, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.symbols - distance)
            for distance in range(self.radius + 1, self.symbols + 1)
        )

    def signatures(self, shingles: HashSequences) -> np.ndarray:
        """Return one signature per text, using a separate shingle hash permutation per symbol."""
        high_bits = (shingles.values >> np.uint64(32)).astype(np.uint32)
        multipliers = _hash_multipliers(self.symbols).astype(np.uint32)
        min_hashes = [
            HashSequences(high_bits * multiplier, shingles.bounds).least()
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1).astype(SYMBOL_DTYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys: one hash per chunk and set of masked positions."""
        masks = list(combinations(range(self.width), self.errors))
        shape = (self.chunks, len(masks), self.width)
        weights = _hash_multipliers(math.prod(shape)).reshape(shape)
        for mask_index, positions in enumerate(masks):
            weights[:, mask_index, list(positions)] = 0
        chunked = signatures.reshape(-1, self.chunks, self.width).astype(
            np.uint64
        ) + np.uint64(1)
        keys = np.einsum("ncw,cew->nce", chunked, weights)
        return keys.reshape(-1, self.chunks * len(masks)).astype(np.int64)


def parity_bits(shingle_set: np.ndarray) -> bytes:
    """Return a bitmap of each bin's shingle count parity, using at least four bins per shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    num_bins = max(512, 1 << (4 * len(shingle_set)).bit_length())
    is_odd = np.zeros(num_bins, np.uint8)
    np.bitwise_xor.at(
        is_odd, (shingle_set % np.uint64(num_bins)).astype(np.int64), np.uint8(1)
    )
    return np.packbits(is_odd).tobytes()


def fold_parities(parities: list[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps down to the size of the smallest, returning one row per set."""
    width = min(map(len, parities)) // 8
    bitmaps = (np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in parities)
    return np.stack([np.bitwise_xor.reduce(bitmap) for bitmap in bitmaps])


def _hash_multipliers(count: int) -> np.ndarray:
    """Return pseudo-random multipliers that are deterministic across machines."""
    return np.array(
        [xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )
