"""License notice detection using conditional compression.

A block of text that contains a license's wording compresses better with that wording as the
dictionary. The templates that save the most bytes become candidates, and each candidate is then
verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, map_texts
from martwright.llm.license_templates import LicenseTemplate, standard_templates

# Every standard template contains one of these cues, so only the text around a cue is scanned.
LICENSE_CUE_PATTERN = "licen[cs]|(?:released|distributed|available) under|copyright|rights reserved|public domain"

# Words that distinguish one license from another, and words that negate a notice.
_LICENSE_NAME_WORDS = frozenset(
    """mit isc apache bsd mozilla mpl gnu gpl lgpl agpl lesser affero cc cc0 commons nc nd sa
    attribution noncommercial commercial noderivatives noderivs sharealike alike endorse""".split()
)
_NEGATION_WORDS = frozenset({"no", "not", "never", "t"})

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_NOTICE_FIELDS = (
    "license string, start bigint, end bigint, reduction double, agreement double, "
    "differences array<string>"
)


class _Notice(NamedTuple):
    """A verified template match, with word offsets in a block or character offsets in a text."""

    license: str
    start: int
    end: int
    reduction: float
    agreement: float
    differences: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: str = LICENSE_CUE_PATTERN,
    min_reduction: float = 0.4,
    min_agreement: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and detected ``notices``.

    A notice has a ``license``, character offsets ``start`` and ``end`` (exclusive), and:

    - ``reduction``: the bytes the template saves, relative to what it saves compressing itself;
    - ``agreement``: the fraction of template words matched in order, penalized for insertions;
    - ``differences``: each wording change, formatted as ``expected -> found``.

    A notice is rejected if it changes a license name or version, or is negated. When notices
    overlap, the one with the most matching words is kept. ``cues`` is a case-insensitive regex that
    every template must match. Null or empty text has no notices. Every row is scanned, regardless
    of its id.
    """
    scanner = _Scanner(
        list(templates or standard_templates()), cues, min_reduction, min_agreement
    )
    for template in scanner.templates:
        if not re.search(scanner.cue_pattern, template.wording):
            raise ValueError(f"no cue would lead to this wording of {template.license}")

    def scan_batch(texts: pa.StringArray) -> Columns:
        has_cue = pc.match_substring_regex(texts, scanner.cue_pattern).to_pylist()
        notices = [
            scanner.notices(text.as_py()) if cue else []
            for text, cue in zip(texts, has_cue)
        ]
        return {"notices": notices}

    scan_result = map_texts(
        F.col("text"), scan_batch, f"notices array<struct<{_NOTICE_FIELDS}>>"
    )
    licenses = F.sort_array(F.array_distinct("notices.license")).alias("licenses")
    scanned = docs.select("doc_id", scan_result["notices"].alias("notices"))
    return scanned.select("doc_id", licenses, "notices")


class _Compressor:
    """A Zstandard compressor that uses the given words as a raw-content dictionary."""

    def __init__(self, words: Sequence[str] = ()) -> None:
        content = _as_bytes(words).rjust(8)
        # These settings leave literals uncompressed, so only matches affect the output size.
        self._zstd = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=6
            ),
        )

    def size_of(self, data: bytes) -> int:
        """Return the compressed size, padding the input so zstd doesn't discard small savings."""
        return len(self._zstd.compress(data + bytes(32 + len(data) // 32)))


class _CompiledTemplate:
    """A template's normalized words, its compressor and the bytes saved compressing those words."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = [_normalize_word(word) for word in _WORD.findall(template.wording)]
        self.compressor = _Compressor(self.words)
        encoded = _as_bytes(self.words)
        self.full_saving = max(
            1, _Compressor().size_of(encoded) - self.compressor.size_of(encoded)
        )


@dataclass
class _Scanner:
    templates: list[LicenseTemplate]
    cues: str
    min_reduction: float
    min_agreement: float

    @property
    def cue_pattern(self) -> str:
        return "(?i)" + self.cues.replace(" ", r"\W+")

    def notices(self, text: str) -> list[_Notice]:
        """Return verified notices in text order, resolving overlaps by highest score."""
        candidates = []
        for words, templates in self._blocks(text):
            for notice in self._confirmed(
                [_normalize_word(word[0]) for word in words], templates
            ):
                score = notice.agreement * (notice.end - notice.start)
                start = words[notice.start].start()
                end = words[notice.end - 1].end()
                candidates.append((score, notice._replace(start=start, end=end)))
        covered, selected = bytearray(len(text)), []
        for _, notice in sorted(candidates, reverse=True):
            if not any(covered[notice.start : notice.end]):
                covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start)

    def _blocks(
        self, text: str
    ) -> Iterator[tuple[list[re.Match], list[_CompiledTemplate]]]:
        """Yield the block of words around each cue, sized for each group of templates.

        A block also covers cues that follow closely, so dense cues don't multiply the work.
        """
        cue_offsets = [match.start() for match in re.finditer(self.cue_pattern, text)]
        for radius, templates in self._by_reach.items():
            covered_until = -1
            for offset in cue_offsets:
                if offset > covered_until:
                    covered_until = offset + radius // 8
                    words = _WORD.finditer(
                        text, max(0, offset - radius), covered_until + radius
                    )
                    yield list(words), templates

    def _confirmed(
        self, words: list[str], templates: list[_CompiledTemplate]
    ) -> Iterator[_Notice]:
        """Rank templates by compression savings on the block and yield the verified matches."""
        block = _as_bytes(words)
        baseline = self._unaided.size_of(block)
        reductions = {
            t: (baseline - t.compressor.size_of(block)) / t.full_saving
            for t in templates
        }
        for template in sorted(templates, key=reductions.get, reverse=True):
            if reductions[template] < self.min_reduction:
                return
            notice = _match_template(words, template, reductions[template])
            if notice and notice.agreement >= self.min_agreement:
                yield notice

    @cached_property
    def _by_reach(self) -> dict[int, list[_CompiledTemplate]]:
        groups: dict[int, list[_CompiledTemplate]] = {}
        for template in map(_CompiledTemplate, self.templates):
            radius = 128
            while radius < 1.25 * len(_as_bytes(template.words)):
                radius *= 8
            groups.setdefault(radius, []).append(template)
        return groups

    @cached_property
    def _unaided(self) -> _Compressor:
        return _Compressor()


def _match_template(
    words: Sequence[str], template: _CompiledTemplate, reduction: float
) -> _Notice | None:
    """Align the template on its longest match in the block. Return None if the meaning differs."""
    expected = template.words
    anchor = SequenceMatcher(None, words, expected, autojunk=False).find_longest_match()
    margin = 2 + len(expected) // 4
    low = max(0, anchor.a - anchor.b - margin)
    high = anchor.a - anchor.b + len(expected) + margin
    actual = words[low:high]
    opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
    matches = [(start, end) for tag, _, _, start, end in opcodes if tag == "equal"]
    if not matches:
        return None
    first, last = matches[0][0], matches[-1][1]
    differences, insertions = [], 0
    for tag, expected_start, expected_end, start, end in opcodes:
        missing = expected[expected_start:expected_end]
        # Words outside the matched range only count if they replace template words.
        extra = actual[max(start, first - len(missing)) : min(end, last + len(missing))]
        if tag == "equal" or not (missing or extra):
            continue
        changed = {*missing, *extra}
        if changed & (_LICENSE_NAME_WORDS | _NEGATION_WORDS) or any(
            word[0].isdigit() for word in missing
        ):
            return None
        differences.append(f"{' '.join(missing)} -> {' '.join(extra)}".strip())
        insertions += len(extra) > len(missing)
    notice_start = max(
        0, low + first - (opcodes[0][2] if opcodes[0][0] != "equal" else 0)
    )
    if _NEGATION_WORDS.intersection(words[max(0, notice_start - 2) : notice_start]):
        return None
    agreement = sum(end - start for start, end in matches) / (
        len(expected) + insertions
    )
    return _Notice(
        template.license, low + first, low + last, reduction, agreement, differences
    )


def _normalize_word(word: str) -> str:
    """Normalize case, licence/license spelling, and version formats such as v3, 3 and 3.0."""
    word = word.lower().replace("licenc", "licens").removesuffix(".0")
    return word[1:] if word[0] == "v" and word[1:2].isdigit() else word


def _as_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
