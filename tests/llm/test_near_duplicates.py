"""Tests for Hamming index recall and near-duplicate grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.jobs import get_job_sql
from martwright.llm import jobs, near_duplicates
from martwright.llm.hamming import (
    SYMBOL_DTYPE,
    HammingIndex,
    fold_parities,
    parity_bits,
)
from martwright.llm.joins import prune_singleton_keys
from martwright.llm.near_duplicates import near_duplicate_groups
from martwright.llm.words import shingles, hash_whitespace_tokens
from tests.llm.support import EDGE_CASE_TEXTS, collect_rows, shingle_set
from tests.support import assert_matches_sql, assert_rows


def find_groups_brute_force(rows, threshold_pct):
    shingle_sets = [
        shingle_set((text or "").encode().lower().split()) for _, text in rows
    ]
    component = {doc_id: doc_id for doc_id, _ in rows}
    valid_docs = [
        (doc_id, ngrams)
        for (doc_id, _), ngrams in zip(rows, shingle_sets)
        if doc_id is not None and ngrams
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(valid_docs, 2):
        if 100 * len(left_set & right_set) >= threshold_pct * len(left_set | right_set):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                key: low if root == high else root for key, root in component.items()
            }
    return [
        (doc_id, len(ngrams), component[doc_id], component[doc_id] == doc_id)
        for (doc_id, _), ngrams in zip(rows, shingle_sets)
    ]


@pytest.mark.parametrize("chunks, width, errors", [(3, 4, 1), (2, 5, 2), (4, 2, 0)])
def test_signatures_within_radius_share_index_key(chunks, width, errors):
    index = HammingIndex(chunks, width, errors)
    original = np.arange(index.symbols, dtype=SYMBOL_DTYPE)
    positions = np.array(list(combinations(range(index.symbols), index.radius)))
    mutated = np.tile(original, (len(positions), 1))
    np.put_along_axis(mutated, positions, 999, axis=1)
    assert (index.keys(mutated) == index.keys(original)).any(axis=1).all()
    assert not (index.keys(original + 1) == index.keys(original)).any()


def test_hamming_distance_estimates_jaccard_distance(prose):
    index = HammingIndex.for_similarity(0.8, 1e-4)
    texts = [prose(104) for _ in range(2_000)]
    batches = (
        [" ".join(words[span]) for words in texts]
        for span in (slice(94), slice(10, None))
    )
    left, right = (
        index.signatures(shingles(hash_whitespace_tokens(pa.array(batch)), 5))
        for batch in batches
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.15)
    assert (distances <= index.radius).mean() >= 0.999


def test_parity_distance_is_lower_bound_on_symmetric_difference():
    values = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    for size in (500, 520, 690):
        left, right = fold_parities(
            [parity_bits(values[:500]), parity_bits(values[10:][:size])]
        )
        diff_size = 10 + size - 490
        assert 0.8 * diff_size <= np.bitwise_count(left ^ right).sum() <= diff_size


def test_singleton_pruning_preserves_hot_key_across_tasks(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    keys = [
        key
        for (key,) in collect_rows(prune_singleton_keys(skewed_df, "key", "id"), "key")
    ]
    assert keys.count(0) == 10_000 and len(keys) < 10_050


def test_groups_match_brute_force_on_borderline_and_edge_cases(
    documents, prose, monkeypatch
):
    monkeypatch.setattr("martwright.llm.near_duplicates.MAX_BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr("martwright.llm.joins.MAX_BROADCAST_MARKS", 0)
    rng = random.Random(5)
    base = prose(120)
    chain = prose(400)
    borderline = prose(104)

    def make_variant():
        words = list(base)
        for position in rng.sample(range(len(words)), rng.randint(1, 3)):
            words[position] = rng.choice(["this", "that"])
        return words

    word_lists = [
        *(make_variant() for _ in range(150)),
        *(chain[start : start + 100] for start in range(0, 300, 10)),
        *(borderline, borderline[:84], borderline[21:]),
        *[["A", "b"], ["a", "\tB"], ["a", "b", "c"]] * 20,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (0, texts[5]),
        (900, "a b"),
        (900, "x"),
        (None, "a b"),
    ]
    groups = near_duplicate_groups(documents(*rows).repartition(3))
    assert_rows(groups, *find_groups_brute_force(rows, 80))


def test_finds_match_when_closer_candidates_fail_verification(
    documents, prose, monkeypatch
):
    """With centre pairs disabled and parity bits zeroed, only the all-pairs pass finds matches."""
    monkeypatch.setattr(near_duplicates, "parity_bits", lambda _: bytes(64))
    original_fn = near_duplicates._pairs_with_centres
    monkeypatch.setattr(
        near_duplicates, "_pairs_with_centres", lambda df: original_fn(df).limit(0)
    )
    base = prose(100)
    variants = [base + prose(13) for _ in range(12)]
    rows = list(
        enumerate(map(" ".join, [*variants, *(words + prose(1) for words in variants)]))
    )
    expected = find_groups_brute_force(rows, 80)
    assert sum(is_canonical for *_, is_canonical in expected) == 12
    assert_rows(near_duplicate_groups(documents(*rows)), *expected)


def test_job_matches_reference_sql(spark, medium_data):
    job = jobs.near_duplicates
    assert_matches_sql(job(spark, medium_data), medium_data, get_job_sql(job))
