"""Tokenize texts with a ``tokenizers`` BPE model, processing each distinct word once.

Most words in a corpus are repeats. Texts are split into chunks at known pre-token boundaries, so
a chunk produces the same tokens regardless of its context.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Token, Tokenizer

T = TypeVar("T")

MAX_CACHED_CHUNKS = 300_000
MAX_CACHED_CHUNK_LENGTH = 32

# Configuration of the "words" tokenizer kind, which drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The effect of those normalizers on ASCII. Applying it first yields fewer distinct chunks.
_NORMALIZE_ASCII = bytes.maketrans(
    f"\n{string.ascii_uppercase}".encode(), f" {string.ascii_lowercase}".encode()
)

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = ".,;:!?"

# No Unicode whitespace character starts with one of these bytes in UTF-8.
_WORD_START_BYTES = _LETTERS + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])

# Both tokenizer kinds map a matching word to a single pre-token, character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks for a batch of texts.

    Text i consists of ``distinct[j]`` for each j in ``order[bounds[i]:bounds[i + 1]]``.
    """

    distinct: list[str]
    order: np.ndarray
    bounds: np.ndarray


@dataclass
class Vocabulary:
    """A tokenizer definition, serialized with each task so only the driver needs the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a deterministic BPE tokenizer (no dropout) from a JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        model = json.loads(definition)["model"]
        if model.get("type") != "BPE" or model.get("dropout"):
            raise ValueError(f"{path} does not hold a BPE model without dropout")
        return cls(definition)

    def __getstate__(self) -> dict[str, object]:
        return {"definition": self.definition, "kind": self.kind}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with no truncation or padding, single-threaded to match its Spark task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def kind(self) -> str | None:
        """The tokenizer kind, ``bytes`` or ``words``, or None if chunking is unsupported."""
        config = json.loads(self.definition)
        splits = _component_steps(config["pre_tokenizer"], "pretokenizers")
        normalizers = _component_steps(config["normalizer"], "normalizers")
        if (
            not splits
            or splits[-1]["type"] != "ByteLevel"
            or splits[-1]["add_prefix_space"]
        ):
            return None
        if not all(map(_stays_in_one_chunk, config["added_tokens"])):
            return None
        if len(splits) == 1 and splits[0].get("use_regex", True) and not normalizers:
            return "bytes"
        return (
            "words"
            if (splits[:-1], normalizers) == ([_WORD_SPLIT], _WORD_NORMALIZERS)
            else None
        )

    @property
    def merge(self) -> Callable[[str], list[Token]]:
        """A function that encodes a pre-token into tokens."""
        return self.tokenizer.model.tokenize

    def strings(self) -> list[str]:
        """Return the model's raw token strings, excluding added tokens."""
        return list(self.tokenizer.get_vocab(with_added_tokens=False))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from plain-word characters to their pre-tokenized form."""
        return {code: "".join(self._split(chr(code))) for code in range(256)}

    @cached_property
    def _added_tokens(self) -> list[str]:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return [token.content.lower() for token in added_tokens]

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """Return the pre-tokens of a chunk, or None if it may contain an added token."""
        if (
            self.kind == "words"
            and (word := chunk.lstrip(" ")).isalpha()
            and word.isascii()
        ):
            return [word.lower()]
        if self.kind and _PLAIN_WORD.fullmatch(chunk):
            return [chunk.translate(self._spelling)]
        lowered = chunk.lower()
        return (
            None
            if any(token in lowered for token in self._added_tokens)
            else self._split(chunk)
        )

    def _simplified(self, data: bytes) -> bytes:
        """Normalize ASCII for ``words`` tokenizers, unless it could affect added-token matches."""
        if self.kind != "words":
            return data
        lowered = data.translate(_NORMALIZE_ASCII)
        return (
            data
            if any(token.encode() in lowered for token in self._added_tokens)
            else lowered
        )

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def chunks(self, texts: pa.StringArray) -> Chunks:
        """Split texts before each word's leading space and between a letter and punctuation.

        If the tokenizer does not support chunking, each text is a single chunk.
        """
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        content = self._simplified(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        )
        is_boundary = (
            _chunk_start_mask(content)
            if self.kind
            else np.zeros(len(content) + 1, bool)
        )
        text_offsets = offsets - offsets[0]
        # A trailing space in one text is not the leading space of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(content)
        ).dictionary_encode()
        return Chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist(),
            chunks.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


class ChunkCache(Generic[T]):
    """A per-worker cache of ``compute`` results by chunk, capped at roughly ``limit`` entries."""

    def __init__(
        self,
        spark: SparkSession,
        compute: Callable[[list[str]], Sequence[T]],
        limit: int = MAX_CACHED_CHUNKS,
    ) -> None:
        self.compute, self.limit = compute, limit
        # Each Python worker has its own copy of a broadcast variable and reuses it across tasks.
        self.known = spark.sparkContext.broadcast({})

    def look_up(self, chunks: list[str]) -> list[T]:
        """Return the value for each of the given distinct chunks, computing any cache misses."""
        cache = self.known.value
        if len(cache) > self.limit:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(cache) - self.limit * 3 // 4):
                cache.popitem()
        values = list(map(cache.get, chunks))
        missed_indices = [index for index, value in enumerate(values) if value is None]
        missed_chunks = [chunks[index] for index in missed_indices]
        for index, chunk, value in zip(
            missed_indices, missed_chunks, self.compute(missed_chunks)
        ):
            values[index] = value
            if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = value
        return values


def _chunk_start_mask(data: bytes) -> np.ndarray:
    """Return a mask of chunk starts, with one entry per byte plus one for the end."""

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in members for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = byte_mask(b" \n")[:-1] & byte_mask(_WORD_START_BYTES)[1:]
    is_boundary[1:-1] |= byte_mask(_LETTERS)[:-1] & byte_mask(_PUNCTUATION.encode())[1:]
    return is_boundary


def _stays_in_one_chunk(token: dict) -> bool:
    """Return whether an added token is context-independent, never split, and not a plain word."""
    content = token["content"]
    needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    may_split = any(
        character.isspace() or character in _PUNCTUATION for character in content
    )
    return (
        not (needs_context or may_split or _PLAIN_WORD.fullmatch(content))
        and content.isascii()
    )


def _component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []
