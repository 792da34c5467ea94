"""Tests for additive document fingerprints, computed as sums of paragraph vectors."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.fingerprints import (
    combine,
    delete,
    fingerprint,
    insert,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, PYTHON_OPERATORS, collect_rows
from tests.support import assert_rows, get_query_plan


@pytest.fixture
def both(spark):
    """Return fingerprint expressions for the ``one`` and ``other`` columns."""
    return fingerprint(F.col("one")), fingerprint(F.col("other"))


def compute_reference_fingerprint(text):
    vector = np.zeros(128, np.int64)
    for paragraph in filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    ):
        digests = (
            hashlib.sha512(f"{salt}:{paragraph}".encode()).digest() for salt in (0, 1)
        )
        vector += 2 * np.array(list(b"".join(digests))) - 255
    return vector.astype(">u2").tobytes().hex()


def test_fingerprints_match_reference_implementation(documents):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "a\nb", "wraps\n" * 700]
    result = with_fingerprints(documents(*((None, text) for text in texts)))
    assert_rows(
        result.select("text", "fingerprint"),
        *((t, compute_reference_fingerprint(t)) for t in texts),
    )
    assert not [
        operator for operator in PYTHON_OPERATORS if operator in get_query_plan(result)
    ]
    assert with_fingerprints(documents()).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(table, both):
    pairs = [
        ("a\nb", "b\r\n\n a"),
        (None, " "),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "a b"),
        ("a", ""),
    ]
    pairs_df = table("one string, other string", *pairs)
    results = collect_rows(pairs_df, both[0] == both[1], fingerprint_similarity(*both))
    assert results[:2] == [(True, 1.0)] * 2 and results[-1] == (False, 0.0)
    assert all(
        not is_equal and 0 <= similarity < 1 for is_equal, similarity in results[2:]
    )


def test_incremental_updates_match_full_recomputation(table, both):
    pairs_df = table("one string, other string", ("a\nb\n" * 300, "b\nc"), ("a", None))
    full = fingerprint(F.concat_ws("\n", "other", "one"))
    other = F.col("other")
    checks = (
        insert(both[0], other) == full,
        delete(full, other) == both[0],
        combine(*both) == full,
    )
    assert collect_rows(pairs_df, *checks) == [(True, True, True)] * 2


@pytest.mark.parametrize("shared", [0, 5, 9])
def test_similarity_estimates_fraction_of_shared_paragraphs(table, both, prose, shared):
    samples = [prose(20) for _ in range(40)]
    pairs = [
        ("\n".join(lines[:10]), "\n".join(lines[10 - shared : 20 - shared]))
        for lines in samples
    ]
    estimates = collect_rows(
        table("one string, other string", *pairs), fingerprint_similarity(*both)
    )
    assert np.mean(estimates) == pytest.approx(shared / 10, abs=0.06)
