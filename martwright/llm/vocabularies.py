"""A common token-counting interface for ``tokenizers``, SentencePiece and tiktoken files.

Each vocabulary splits texts into ``chunks``, splits a chunk into ``pre_tokens``, and encodes a
pre-token with ``merge``. It is serialized with each task, so only the driver needs the file.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from martwright.llm.tokenizing import Chunks, Vocabulary

# The GPT-2 pre-tokenization pattern. A ranks file doesn't record which pattern it was built for.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches a word with its leading SentencePiece space markers.
_SPACED_WORD = re.compile("▁+[^▁]*|[^▁]+")

# A model is a protobuf, so appended fields override earlier ones. These bytes disable the character
# map (2), dummy prefix (3) and extra whitespace removal (4) in its normalizer (field 3).
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


@dataclass
class SentencePieceVocabulary:
    """A SentencePiece model. Its pre-tokens are the words of the normalized text."""

    model: bytes

    def __getstate__(self) -> dict[str, object]:
        return {"model": self.model, "keeps_words_apart": self.keeps_words_apart}

    @cached_property
    def keeps_words_apart(self) -> bool:
        """True if no token, including the unknown token, can span a word boundary."""
        pieces = self.strings()
        return "▁" in pieces and all(map(_SPACED_WORD.fullmatch, pieces))

    @cached_property
    def merge(self) -> Callable[[str], list[int]]:
        """A function that encodes already normalized text."""
        return SentencePieceProcessor(model_proto=self.model + _NO_NORMALIZER).encode

    def strings(self) -> list[str]:
        """Return the model's pieces."""
        return self._processor.id_to_piece(list(range(len(self._processor))))

    def pre_tokens(self, chunk: str) -> list[str]:
        """Return the chunk as a single pre-token."""
        return [chunk]

    def chunks(self, texts: pa.StringArray) -> Chunks:
        """Split each normalized text into words, or keep it whole if tokens may span words."""
        normalized = map(self._processor.normalize, texts.to_pylist())
        split = _SPACED_WORD.findall if self.keeps_words_apart else self.pre_tokens
        return _as_chunks(map(split, normalized))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


@dataclass
class TiktokenVocabulary:
    """A tiktoken file of byte strings and their ranks. It has no special tokens."""

    listing: bytes
    pattern: str

    def __getstate__(self) -> dict[str, object]:
        return {"listing": self.listing, "pattern": self.pattern}

    @cached_property
    def merge(self) -> Callable[[str], list[int]]:
        """A function that encodes a pre-token without splitting it again."""
        return tiktoken.Encoding(
            "uncut", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        ).encode_ordinary

    def strings(self) -> list[str]:
        """Return the tokens as text, dropping incomplete UTF-8 sequences."""
        return [token.decode(errors="ignore") for token in self._ranks]

    def pre_tokens(self, chunk: str) -> list[str]:
        """Return the chunk as a single pre-token."""
        return [chunk]

    def chunks(self, texts: pa.StringArray) -> Chunks:
        """Split each text into matches of the pre-tokenization pattern."""
        matches = map(regex.compile(self.pattern).finditer, texts.to_pylist())
        return _as_chunks(
            [match[0] for match in text_matches] for text_matches in matches
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.listing.splitlines())
        return {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }


AnyVocabulary = Vocabulary | SentencePieceVocabulary | TiktokenVocabulary


def read_vocabulary(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> AnyVocabulary:
    """Load a SentencePiece ``.model``, ``.tiktoken`` ranks (using ``pattern``) or BPE JSON."""
    file = Path(path)
    if file.suffix == ".model":
        return SentencePieceVocabulary(file.read_bytes())
    if file.suffix == ".tiktoken":
        return TiktokenVocabulary(file.read_bytes(), pattern)
    return Vocabulary.from_file(path)


def _as_chunks(split_texts: Iterable[list[str]]) -> Chunks:
    chunk_lists = pa.array(split_texts, pa.list_(pa.string()))
    chunks = chunk_lists.flatten().dictionary_encode()
    return Chunks(
        chunks.dictionary.to_pylist(),
        chunks.indices.to_numpy(),
        chunk_lists.offsets.to_numpy(),
    )
