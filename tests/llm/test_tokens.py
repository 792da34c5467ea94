"""Tests for token counting and sequence packing against the reference tokenizer libraries."""

import base64
import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from martwright.llm import jobs
from martwright.llm.packing import (
    assemble_sequences,
    pack_pieces,
    shortest_pack_first,
    tokenize_into_pieces,
)
from martwright.llm.token_counts import count_tokens, find_whole_tokens
from martwright.llm.tokenizing import ChunkCache, Vocabulary, tokenizer_path
from martwright.llm.vocabularies import BYTE_LEVEL_PATTERN
from tests.llm.support import EDGE_CASE_TEXTS, read_source_rows, collect_rows
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\r\t.,!?'a1ÉßÿΣİ中😀\u0301\u0085\u00a0\u2003\u3000\x1c",
    *("  ", "the", " The", "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"),
]


def generate_edge_case_texts():
    rng = random.Random(4)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6_000)
    ]


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def load_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_gapless(placements, capacity):
    """Assert (sequence, offset, length) placements are contiguous and return the padding ratio."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return 1 - sum(sizes.values()) / (capacity * len(sizes))


@pytest.fixture(params=[jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER, "prefixed"])
def tokenizer_file(request, tmp_path):
    if request.param != "prefixed":
        assert Vocabulary.from_file(tokenizer_path(request.param)).kind
        return tokenizer_path(request.param)
    config = json.loads(Path(tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    return str(tmp_path / "prefixed.json")


@pytest.mark.parametrize(
    "name",
    ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"],
)
def test_counts_match_sentencepiece_and_tiktoken(documents, name):
    texts = [*generate_edge_case_texts(), "<s>a ▁b▁ <0x41></s> <unk>", "the cat"]
    path = tokenizer_path(name)
    counts = count_tokens(documents(*enumerate(texts)).coalesce(1), path)
    encode = load_encoder(path)
    actual = sorted(collect_rows(counts, "doc_id", "n_tokens", "n_whole_tokens"))
    assert [row[1] for row in actual] == [len(encode(text or "")) for text in texts]
    assert actual[-1][1:] == (2, 2)
    assert_rows(count_tokens(documents((1, None)), path), (1, 0, 0, 0))


def test_counts_and_ids_match_reference_tokenizer(documents, tokenizer_file):
    texts = generate_edge_case_texts()
    docs = documents(*enumerate(texts)).coalesce(1)
    expected = encode_with_reference_tokenizer(tokenizer_file, texts)
    assert_rows(
        count_tokens(docs, tokenizer_file).drop("n_whole_tokens"),
        *(
            (i, len((text or "").encode()), len(expected[i]))
            for i, text in enumerate(texts)
        ),
    )
    buffers = [b""] * len(texts)
    pieces = tokenize_into_pieces(docs, tokenizer_file, end_id=7, capacity=100)
    for doc_id, _, ids in sorted(collect_rows(pieces, "doc_id", "start", "ids")):
        buffers[doc_id] += ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in buffers] == [
        [*ids, 7] for ids in expected
    ]


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_whole_tokens(Vocabulary(tokenizer.to_str())) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }


def test_chunk_cache_size_is_bounded(spark):
    cache = ChunkCache(spark, lambda chunks: list(map(int, chunks)), limit=10)
    for i in range(1, 100):
        assert cache.look_up(["0", str(i)]) == [0, i] and len(cache.known.value) <= 12


def test_counting_job_matches_reference_and_uses_whole_token_fast_path(
    spark, small_data
):
    doc_ids, texts = zip(*read_source_rows(small_data, "documents", "doc_id", "text"))
    counts = map(
        len,
        encode_with_reference_tokenizer(tokenizer_path(jobs.COUNTING_TOKENIZER), texts),
    )
    result = collect_rows(jobs.token_counts(spark, small_data))
    assert [row[:4] for row in result] == [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert sum(row[4] for row in result) > 0


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected.sort()
        expected.append(
            expected.pop(0) + length
            if expected and expected[0] + length <= 24
            else length
        )
    packed_counts, pack_sizes = Counter(), []
    for pattern, count in shortest_pack_first(histogram, 24).items():
        packed_counts.update({length: repeats * count for length, repeats in pattern})
        pack_sizes += [sum(length * repeats for length, repeats in pattern)] * count
    assert packed_counts == histogram and sorted(pack_sizes) == sorted(expected)


def test_pattern_count_stays_small_for_trillions_of_pieces():
    assert len(shortest_pack_first({2048: 10**12, 300: 10**12, 7: 10**9}, 2048)) <= 9


def test_packing_is_partition_independent_with_skew_and_duplicates(table, monkeypatch):
    monkeypatch.setattr("martwright.llm.packing.RANK_GROUP_PIECES", 20)
    rng = random.Random(1)
    rows = [
        (doc_id, 0, rng.choice([9, 9, rng.randint(1, 64)]), "x", "y")
        for doc_id in range(900)
    ]
    rows += [(None, None, 9, "x", "y")] * 30
    pieces = table(
        "doc_id long, start long, length int, rank string, offset string", *rows
    )
    packed_rows = collect_rows(pack_pieces(pieces, 64))
    assert_rows(pack_pieces(pieces.repartition(5), 64), *packed_rows)
    assert Counter(row[:4] for row in packed_rows) == Counter(row[:4] for row in rows)
    assert assert_gapless([(row[5], row[4], row[2]) for row in packed_rows], 64) < 0.05


@pytest.mark.parametrize("length", [None, 0, 65])
def test_packing_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError):
        pack_pieces(table("doc_id long, start long, length long", (1, 0, length)), 64)


def test_sequences_are_assembled_and_padded(table):
    ids = [np.array(values, "<u4").tobytes() for values in ([5], [6, 7], [6, 7, 5, 9])]
    schema = "doc_id long, start long, length long, ids binary"
    packed = pack_pieces(table(schema, (1, 0, 1, ids[0]), (2, 0, 2, ids[1])), 4)
    assert collect_rows(assemble_sequences(packed, 4, pad_id=9)) == [
        (0, ids[2], [2, 1])
    ]


def test_handles_blank_texts_and_empty_input(documents):
    path = tokenizer_path(jobs.PACKING_TOKENIZER)
    blank_docs = documents((None, None), (None, ""))
    assert_rows(count_tokens(blank_docs, path), *[(None, 0, 0, 0)] * 2)
    assert_rows(
        tokenize_into_pieces(blank_docs, path, 1, 8),
        *[(None, 0, 1, 1, b"\1\0\0\0")] * 2,
    )
    assert count_tokens(documents(), path).isEmpty()


def test_packing_job_packs_each_token_once_with_low_padding(spark, small_data):
    doc_ids, texts = zip(*read_source_rows(small_data, "documents", "doc_id", "text"))
    encoded = encode_with_reference_tokenizer(
        tokenizer_path(jobs.PACKING_TOKENIZER), texts
    )
    remaining = {
        doc_id: np.array([*ids, 1], "<u4") for doc_id, ids in zip(doc_ids, encoded)
    }
    pieces = sorted(collect_rows(jobs.packed_pieces(spark, small_data)))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert doc_tokens == start + len(remaining[doc_id])
        assert checksum == zlib.crc32(remaining[doc_id][:length])
        remaining[doc_id] = remaining[doc_id][length:]
    assert not any(map(len, remaining.values()))
    assert assert_gapless([(row[5], row[6], row[2]) for row in pieces], 2048) < 0.03
