"""Tests that the per-class language models are normalized and detect held-out toxic texts.

The toxic examples are synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import jobs
from martwright.llm.toxicity import fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, read_source_rows, collect_rows
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"
VOCABULARY = [f"w{i}" for i in range(300)]


def generate_synthetic_text(rng, is_toxic):
    """Generate a text. Both classes use "silly" and "goose", but only toxic texts as a bigram."""
    words = rng.choices(VOCABULARY, k=60)
    insult = rng.choice(["silly goose", f"Blorgish{rng.choice(VOCABULARY)}!"])
    words[10], words[30] = (insult, insult) if is_toxic else ("goose", "silly")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(0)
    rows = [(i, generate_synthetic_text(rng, i % 5 == 0)) for i in range(1_500)]
    rows += [(5 * i, f"{rows[0][1]} harmless") for i in range(300, 800)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs = table("doc_id long, text string", *rows, (2, None), (None, "x"))
    return fit_toxicity(
        docs.withColumn("label", F.lit("extra")), table(LABELS_SCHEMA, *labels)
    )


def test_probabilities_sum_to_one_per_context_and_class(model):
    language_models = model.languages
    word_ids = np.arange(len(language_models.word_probability))
    assert len(language_models.bigrams) > 0
    for context in word_ids:
        probabilities = language_models.probabilities(
            np.full_like(word_ids, context), word_ids
        )
        assert (probabilities > 0).all() and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_detects_toxic_phrases_and_inflections_in_held_out_texts(model, documents):
    rng = random.Random(1)
    docs = documents(*((i, generate_synthetic_text(rng, i % 2)) for i in range(200)))
    assert_rows(
        model.score(docs).select("doc_id", "predicted"),
        *((n, n % 2) for n in range(200)),
    )
    non_toxic_docs = model.drop_toxic(docs)
    assert non_toxic_docs.columns == docs.columns and non_toxic_docs.count() == 100


def test_duplicated_toxic_text_does_not_bias_neutral_words(model, documents):
    assert model.score(documents((1, "w1 harmless w2 harmless"))).first().predicted == 0


def test_edge_case_texts_score_as_non_toxic(model, documents):
    scores = collect_rows(
        model.score(documents(*((None, text) for text in EDGE_CASE_TEXTS))), "score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.3 for (score,) in scores
    )
    assert model.score(documents()).isEmpty()


def test_keeps_all_documents_when_labels_are_empty(documents, table):
    docs = documents((1, "a b"), (2, None))
    assert fit_toxicity(docs, table(LABELS_SCHEMA)).drop_toxic(docs).count() == 2


def test_job_detects_toxic_texts_without_label_leakage(spark, medium_data, tmp_path):
    label_by_id = dict(read_source_rows(medium_data, "labels", "doc_id", "toxic"))
    scored = sorted(collect_rows(jobs.toxicity_scores(spark, medium_data)))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2) for row in scored)
    held_out = [
        (label_by_id[row[0]], row[3])
        for row in scored
        if row[1] and row[0] in label_by_id
    ]
    assert 2 * held_out.count((1, 1)) / sum(map(sum, held_out)) >= 0.75

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    flipped = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = jobs.read_corpus_table(spark, medium_data, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rescored = sorted(collect_rows(jobs.toxicity_scores(spark, str(tmp_path))))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])
