"""Order-independent document fingerprints that support incremental updates.

Each paragraph is hashed to a vector of LANES integers, and a fingerprint is their sum modulo 2^16
(Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). Texts with the same
paragraphs, in any order, have the same fingerprint. Adding or subtracting a vector inserts or
deletes a paragraph without rereading the document.

Vector components are odd integers between -255 and 255. A sum of up to several thousand vectors
does not overflow, so it is also a random projection of the paragraph counts and can be used to
estimate text similarity. Fingerprints resist accidental collisions but are not cryptographically
secure: 65,536 copies of a paragraph cancel out.

All functions take and return columns, and use built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
MODULUS = 2**16

_LANES_PER_DIGEST = 64
_LANE_DIGITS = 4


def split_paragraphs(text: Column) -> Column:
    """Split a text into trimmed, non-blank lines; null yields an empty array."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_remove(trimmed, "")


def fingerprint(text: Column) -> Column:
    """Return the fingerprint as 512 hex digits, all zeros for a null or blank text."""
    zero = F.array_repeat(F.lit(0).cast("bigint"), LANES)
    return F.aggregate(
        split_paragraphs(text),
        zero,
        lambda acc, line: _plus(acc, _paragraph_vector(line)),
        _encode_lanes,
    )


def combine(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return _encode_lanes(_plus(_decode_lanes(left), _decode_lanes(right)))


def insert(stored: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to a stored fingerprint."""
    return combine(stored, fingerprint(text))


def delete(stored: Column, text: Column) -> Column:
    """Remove the paragraphs of ``text`` from a stored fingerprint."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(stored), _decode_lanes(fingerprint(text)), lambda a, b: a - b
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints share, from 0 to 1.

    Returns 1 only for equal fingerprints. Otherwise it estimates the Dice coefficient of the
    paragraph counts with a standard error of at most 0.09. Returns null if either input is null.
    """

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def dice(pair: Column) -> Column:
        u, v = pair[0], pair[1]
        return F.greatest(2 * dot(u, v) / (dot(u, u) + dot(v, v)), F.lit(0.0))

    estimate = _evaluate_once(F.array(_decode_lanes(left), _decode_lanes(right)), dice)
    return F.when(left == right, 1.0).when(left != right, estimate)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def _paragraph_vector(paragraph: Column) -> Column:
    """Hash a paragraph to a vector with one lane per byte of its salted SHA-512 digests."""
    salts = range(LANES // _LANES_PER_DIGEST)
    digests = F.concat(
        *(F.sha2(F.concat(F.lit(f"{salt}:"), paragraph), 512) for salt in salts)
    )

    def unpack_lanes(word: Column) -> Column:
        octets = (F.shiftright(word, shift).bitwiseAND(255) for shift in (24, 16, 8, 0))
        return F.array(*(2 * octet - 255 for octet in octets))

    return F.flatten(F.transform(_parse_hex_array(digests, 2 * LANES, 8), unpack_lanes))


def _plus(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _encode_lanes(lanes: Column) -> Column:
    def to_hex(lane: Column) -> Column:
        return F.lpad(F.hex(lane.bitwiseAND(MODULUS - 1)), _LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lanes, to_hex), ""))


def _decode_lanes(hex_string: Column) -> Column:
    """Decode a fingerprint into its lanes as signed 16-bit values."""
    sign_bit = MODULUS // 2
    lanes = _parse_hex_array(hex_string, LANES * _LANE_DIGITS, _LANE_DIGITS)
    return F.transform(lanes, lambda lane: lane.bitwiseXOR(sign_bit) - sign_bit)


def _parse_hex_array(hex_string: Column, length: int, width: int) -> Column:
    """Parse ``length`` hex digits into an array of integers, ``width`` digits each."""

    def parse(data: Column) -> Column:
        def parse_chunk(start: Column) -> Column:
            return F.conv(F.substring(data, start, width).cast("string"), 16, 10).cast(
                "bigint"
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(length), F.lit(width)), parse_chunk
        )

    return _evaluate_once(hex_string.cast("binary"), parse)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
