"""Passage-level deduplication using hashes of sliding sentence windows (spans)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martwright.llm.batches import Columns, map_slices
from martwright.llm.joins import prune_singleton_keys
from martwright.operators.skew import lookup_join
from martwright.storage import pin, pinned

# A sentence ends at a newline, at CJK terminal punctuation, or at other terminal punctuation
# followed by optional closing quotes or brackets and then whitespace.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")
_WORD = re.compile(r"\s*\S+\s*")


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into sentences and grouping them into spans.

    A span covers ``sentences`` sentences and is extended until it has ``min_words`` words, since a
    few short sentences can repeat by chance. It ends early once it reaches ``enough_words``.
    Sentences longer than ``clause_words`` words are split into clauses; otherwise a passage pasted
    into a long sentence or into unpunctuated text would go undetected.

    All copies of a passage are split identically, regardless of context, except for
    ``clause_words`` words at either end. So if a passage has ``2 * clause_words + enough_words``
    words (50 by default), everything between those ends is always removed from later copies.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20
    clause_words: int = 15

    def __post_init__(self) -> None:
        if min(self.sentences, self.enough_words, self.clause_words) < 1:
            raise ValueError(
                "sentences, enough_words and clause_words must be at least 1"
            )

    def split(self, text: str) -> list[str]:
        """Split text into sentences, keeping trailing whitespace so they rejoin losslessly."""
        indent = len(text) - len(text.lstrip())
        max_words = self.clause_words
        offsets = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text, indent)),
            len(text),
        ]
        sentences = []
        for start, end in pairwise(offsets):
            sentence = text[start:end]
            if (
                len(sentence) > 2 * max_words
                and len(sentence.split(maxsplit=max_words)) > max_words
            ):
                sentences += _split_clauses(sentence, max_words)
            elif sentence:
                sentences.append(sentence)
        return sentences

    def spans(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the start and end (exclusive) sentence indices of each span, in order.

        Includes the shortest span starting at each sentence and the shortest ending at each
        sentence, so the spans inside a repeated passage cover it through to its end.
        """
        word_offsets = list(accumulate(word_counts, initial=0))
        start = 0
        for end, end_offset in enumerate(word_offsets):
            previous_start = start
            while (
                n_words := end_offset - word_offsets[start]
            ) >= self.enough_words or (
                n_words >= self.min_words and end - start >= self.sentences
            ):
                yield start, end
                start += 1
            if start == previous_start > 0:
                yield start - 1, end


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier in the corpus.

    Spans are compared by their words, ignoring case and whitespace, and ordered by ``doc_id`` and
    then by position in the document. All rows and columns are returned, with updated ``text`` plus
    ``removed_sentences`` and ``removed_chars``, which overwrite any columns with those names. Line
    breaks between the remaining sentences are preserved.

    Null text stays null, a text shorter than a span is unchanged, and a later copy of a longer text
    becomes empty. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Rows with a null id are never matched and are unchanged.
    """
    removed_chars = F.zeroifnull(F.length("row.text") - F.length("text")).cast("bigint")
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("removed_sentences", F.col("removed"))
        .withField("removed_chars", removed_chars)
    )
    return (
        _remove_duplicate_sentences(docs, rule).select(row.alias("row")).select("row.*")
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but omit the counts and drop rows that become empty."""
    remaining = _remove_duplicate_sentences(docs, rule).where(
        (F.col("removed") == 0) | (F.col("text") != "")
    )
    row = F.col("row").withField("text", F.col("text"))
    return remaining.select(row.alias("row")).select("row.*")


def _remove_duplicate_sentences(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each ``row`` as a struct, its deduplicated ``text`` and ``removed`` sentence count."""
    text = F.col("text").cast("string")
    keyed = docs.select(
        F.col("doc_id").cast("bigint"),
        F.hash(text).alias("version"),
        F.struct("*").withField("text", text).alias("row"),
    )
    texts = keyed.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "version", "row.text"
    )
    with pinned(_hash_spans(texts, rule)) as all_spans:
        spans = pin(prune_singleton_keys(all_spans, "hash", "doc_id", "number"))

    position = F.struct("doc_id", "version", "number")
    first_occurrences = spans.groupBy("hash", "check").agg(
        F.min(position).alias("first")
    )
    duplicates = (
        lookup_join(spans, first_occurrences, ["hash", "check"], "inner")
        .where(position != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("number").alias("numbers"))
    )

    original_text = F.col("row.text")
    has_duplicates = F.col("numbers").isNotNull()
    deduplicated_text = F.when(has_duplicates, F.col("cut.text")).otherwise(
        original_text
    )
    return (
        keyed.join(duplicates.hint("shuffle_hash"), ["doc_id", "version"], "left")
        .withColumn(
            "cut",
            _remove_spans(
                F.when(has_duplicates, original_text), F.col("numbers"), rule
            ),
        )
        .select("row", deduplicated_text.alias("text"), "cut.removed")
    )


def _hash_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span, with its index in the text and both halves of its 128-bit hash."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        digests = [
            b"".join(_span_digests(text, rule)) for text in batch["text"].to_pylist()
        ]
        span_counts = [len(doc_digests) // 16 for doc_digests in digests]
        hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        return {
            "hash": hash_halves[:, 0],
            "check": hash_halves[:, 1],
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), span_counts),
            "version": np.repeat(batch["version"].to_numpy(), span_counts),
            "number": np.concatenate(
                [np.arange(count, dtype=np.int32) for count in span_counts]
            ),
        }

    schema = "hash bigint, check bigint, doc_id bigint, version int, number int"
    return map_slices(texts, hash_batch, schema)


def _split_clauses(sentence: str, max_words: int) -> list[str]:
    """Split at the best content-defined word boundary in each sliding window of ``max_words``.

    Boundaries after a comma, semicolon or colon are preferred, then those after the word with the
    smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    words = _WORD.findall(sentence)
    boundaries = [
        (word[-1] not in ",;:", crc32(word.encode()), position)
        for position, word in enumerate(sentence.lower().split(), 1)
    ]
    offsets = sorted(
        {min(boundaries[i : i + max_words])[2] for i in range(len(words) - max_words)}
    )
    return [
        "".join(words[start:end]) for start, end in pairwise([0, *offsets, len(words)])
    ]


def _span_digests(text: str, rule: SpanRule) -> list[bytes]:
    sentence_words = [sentence.lower().split() for sentence in rule.split(text)]
    normalized = [" ".join(words).encode() for words in sentence_words]
    spans = rule.spans(list(map(len, sentence_words)))
    return [xxh3_128_digest(b" ".join(normalized[start:end])) for start, end in spans]


def _remove_spans(text: Column, span_indices: Column, rule: SpanRule) -> Column:
    """Return a struct of ``text`` without the given spans and the ``removed`` sentence count."""
    result_type = pa.struct({"text": pa.string(), "removed": pa.int64()})

    def remove_from_batch(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        pairs = zip(texts, duplicate_spans)
        results = (
            _cut(text.as_py() or "", spans.as_py() or (), rule) for text, spans in pairs
        )
        return pa.array(results, result_type, size=len(texts))

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in a downstream filter.
    return F.arrow_udf(
        remove_from_batch, "text string, removed bigint"
    ).asNondeterministic()(text, span_indices)


def _cut(text: str, span_indices: Iterable[int], rule: SpanRule) -> tuple[str, int]:
    sentences = rule.split(text)
    spans = list(rule.spans([len(sentence.split()) for sentence in sentences]))
    retained = []
    to_remove = {position for i in span_indices for position in range(*spans[i])}
    for position, sentence in enumerate(sentences):
        if position not in to_remove:
            retained.append(sentence)
        elif retained and _trailing_whitespace(sentence).count(
            "\n"
        ) > _trailing_whitespace(retained[-1]).count("\n"):
            retained[-1] = retained[-1].rstrip() + _trailing_whitespace(sentence)
    remainder = "".join(retained)
    is_last_removed = len(sentences) - 1 in to_remove
    return remainder.rstrip() if is_last_removed else remainder, len(sentences) - len(
        retained
    )


def _trailing_whitespace(sentence: str) -> str:
    return sentence[len(sentence.rstrip()) :]
