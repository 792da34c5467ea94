"""Tests for sentence span deduplication, which keeps only the first occurrence of each span."""

import random

from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import jobs
from martwright.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.support import read_source_rows, collect_rows
from tests.support import assert_rows


def find_spans_brute_force(sentences, rule):
    """Return the shortest spans that satisfy the rule and start or end at each sentence."""

    def is_long_enough(span):
        word_count = sum(map(len, sentences[slice(*span)]))
        meets_minimums = (
            span[1] - span[0] >= rule.sentences and word_count >= rule.min_words
        )
        return meets_minimums or word_count >= rule.enough_words

    spans = set()
    for i in range(len(sentences)):
        forwards = ((i, end) for end in range(i + 1, len(sentences) + 1))
        backwards = ((start, i + 1) for start in range(i, -1, -1))
        spans |= {
            next(filter(is_long_enough, candidates), None)
            for candidates in (forwards, backwards)
        }
    return sorted(spans - {None})


def deduplicate_spans_brute_force(rows, rule):
    """Yield each document's ID, retained words and removed sentence count, in ID order."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed = [sentence.split() for sentence in rule.split(text)], set()
        for start, end in find_spans_brute_force(sentences, rule):
            span = tuple(
                word.lower() for words in sentences[start:end] for word in words
            )
            removed.update(range(start, end) if span in seen else ())
            seen.add(span)
        retained = (words for i, words in enumerate(sentences) if i not in removed)
        yield doc_id, [word for words in retained for word in words], len(removed)


@given(st.text('ab ,.!"\n。\u2003'), st.integers(1, 4))
def test_sentence_split_is_lossless(text, clause_words):
    sentences = SpanRule(clause_words=clause_words).split(text)
    assert "".join(sentences) == text
    assert text.isspace() or all(
        0 < len(part.split()) <= clause_words for part in sentences
    )


def test_splits_at_sentence_boundaries():
    sentences = ["\nPi is 3.14. ", 'He said "no!" ', "A title\n\n", "好。", "End"]
    assert SpanRule().split("".join(sentences)) == sentences


def test_keeps_first_occurrence_and_handles_edge_cases(documents):
    span = "A b. C d! E f?"
    cases = [
        (5, f"Mine. {span}\n\nAlso mine.", "Mine.\n\nAlso mine.", 3),
        (1, f"First. {span}", f"First. {span}", 0),
        (1, f"First. {span}", f"First. {span}", 0),
        (2, "a  B.\nc d! e F?", "", 3),
        (
            2,
            "Same id. Other text. Stays whole.",
            "Same id. Other text. Stays whole.",
            0,
        ),
        (3, "A b. C d! Only two.", "A b. C d! Only two.", 0),
        (4, "So on. " * 50_000, "So on.", 49_999),
        (6, "No. No. No.", "No. No. No.", 0),
        (7, "No. No. No.", "No. No. No.", 0),
        (8, None, None, 0),
        (9, " ", " ", 0),
        (None, span, span, 0),
    ]
    docs = documents(*(case[:2] for case in cases))
    result = remove_repeated_spans(docs, SpanRule(min_words=5))
    assert result.columns == [*docs.columns, "removed_sentences", "removed_chars"]
    assert_rows(
        result.select("doc_id", "text", "removed_sentences", "removed_chars", "row"),
        *(
            (key, new, n, len(old or "") - len(new or ""), "extra")
            for key, old, new, n in cases
        ),
    )


def test_detects_repeated_passage_in_unpunctuated_text(documents, prose):
    passage = prose(80)
    contexts = [(prose(40), prose(40)) for _ in range(20)]
    docs = documents(
        *enumerate(" ".join(prefix + passage + suffix) for prefix, suffix in contexts)
    )
    texts = dict(collect_rows(remove_repeated_spans(docs), "doc_id", "text"))
    assert " ".join(passage) in texts.pop(0)
    for doc_id, text in texts.items():
        prefix, suffix = map(" ".join, contexts[doc_id])
        assert (
            text.startswith(prefix)
            and text.endswith(suffix)
            and len(text.split()) < 120
        )


def test_detects_repeated_fifty_word_passages_in_any_context(documents, prose):
    rng = random.Random(5)

    def make_words(count, period_weight):
        punctuation = rng.choices([".", ",", ""], [period_weight, 0.05, 1], k=count)
        return [word + mark for word, mark in zip(prose(count), punctuation)]

    passages = [
        make_words(50, weight) for weight in (0, 0.03, 0.07, 0.3) for _ in range(150)
    ]
    passages += [
        prose(cycle_length) * (50 // cycle_length) for cycle_length in (1, 2, 5)
    ]
    copies = [
        " ".join(make_words(30, 0.07) + passage + make_words(30, 0.07))
        for passage in passages * 2
    ]
    texts = dict(
        collect_rows(
            remove_repeated_spans(documents(*enumerate(copies))), "doc_id", "text"
        )
    )
    for doc_id, passage in enumerate(passages, len(passages)):
        assert len(texts[doc_id].split()) <= 90
        assert len(set(passage)) <= 5 or " ".join(passage[15:35]) not in texts[doc_id]


def test_removes_short_trailing_sentence_of_duplicate(documents, prose):
    text = " ".join(" ".join(prose(count)) + "." for count in (12, 12, 3))
    result = remove_repeated_spans(
        documents((1, text), (2, text), (3, f"{text} Mine."))
    )
    assert_rows(result.select("doc_id", "text"), (1, text), (2, ""), (3, "Mine."))


def test_job_matches_brute_force(spark, medium_data):
    result = jobs.texts_without_repeats(spark, medium_data)
    actual = collect_rows(result, "doc_id", "text", "removed_sentences")
    docs = read_source_rows(medium_data, "documents", "doc_id", "text")
    expected = list(deduplicate_spans_brute_force(docs, SpanRule()))
    assert [(doc_id, text.split(), n) for doc_id, text, n in sorted(actual)] == expected
    assert 0.05 < sum(n > 0 for _, _, n in expected) / len(expected) < 0.3
