"""Tests that the containment search finds exactly the same pairs as a brute-force comparison."""

import random
import re

import pytest

from martwright.llm import jobs
from martwright.llm.decontamination import find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, read_source_rows, shingle_set
from tests.support import assert_rows


def find_leaks_brute_force(docs, items, percent):
    def tokenize(text):
        return re.sub(r"[^\w\s]|_", "", (text or "").lower()).split()

    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
    ]
    for doc_id, text in set(docs):
        doc_shingles = {
            width: shingle_set(tokenize(text), width)
            for width in {len(tokens[:5]) for _, tokens in tokenized_items}
        }
        for item_id, tokens in tokenized_items:
            num_shingles = len(shingle_set(tokens))
            num_shared = len(shingle_set(tokens) & doc_shingles[len(tokens[:5])])
            if doc_id is not None and 100 * num_shared >= percent * num_shingles:
                yield doc_id, item_id, num_shingles, num_shared, num_shared / num_shingles


@pytest.mark.parametrize("percent, max_broadcast", [(80, 10_000), (50, 0)])
def test_finds_complete_truncated_and_split_items(
    documents, table, prose, monkeypatch, percent, max_broadcast
):
    monkeypatch.setattr("martwright.llm.joins.MAX_BROADCAST_MARKS", max_broadcast)
    rng, template = random.Random(2), prose(9)
    item_tokens = [prose(size) for size in (2, 4, 5, 6, 14, 20, 21, 36, 37, 150)]
    item_tokens += [template + prose(15) for _ in range(5)]
    texts = [*EDGE_CASE_TEXTS, " ".join(template)]
    for tokens in item_tokens:
        half = len(tokens) // 2
        variants = [tokens[: rng.randint(half, len(tokens))] for _ in range(6)]
        variants += [
            tokens[:half] + prose(3_000) + tokens[half:],
            [f'"{word.upper()},' for word in tokens],
        ]
        texts += [
            " ".join(prose(rng.choice([0, 30, 2_000])) + variant + prose(3))
            for variant in variants
        ]
    docs = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-1])]
    items = [*enumerate(map(" ".join, item_tokens)), (90, None), (91, "?!")] * 2 + [
        (None, texts[-2])
    ]
    actual = find_contamination(
        documents(*docs), table("item_id long, text string", *items), percent / 100
    )
    expected = list(find_leaks_brute_force(docs, items, percent))
    assert len(item_tokens) < len(expected) < len(docs)
    assert_rows(actual, *expected)


def test_empty_benchmark_returns_no_matches(documents, table):
    assert find_contamination(
        documents((1, "a b")), table("item_id int, text string")
    ).isEmpty()


def test_benchmark_leaks_job_matches_brute_force(spark, small_data):
    docs = read_source_rows(small_data, "documents", "doc_id", "text")
    items = read_source_rows(small_data, "benchmark", "item_id", "text")
    expected = list(find_leaks_brute_force(docs, items, 80))
    assert expected
    assert_rows(jobs.benchmark_leaks(spark, small_data), *expected)
