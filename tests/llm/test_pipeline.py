"""Tests that each pipeline stage removes exactly the records it targets.

The toxic text is synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.storage import pin
from tests.llm.support import collect_rows


@pytest.fixture
def corpus(table, tmp_path):
    def write(docs, labels, items):
        docs.withColumn("n_chars", F.length("text")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("doc_id long, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table("item_id long, text string", *items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_filters_output_of_previous_stage(spark, corpus, documents, prose):
    rng, vocabulary = random.Random(3), prose(200)

    def make_sentences(count):
        return " ".join(
            " ".join(rng.choices(vocabulary, k=9)) + "." for _ in range(count)
        )

    texts = {doc_id: make_sentences(12) for doc_id in range(200)}
    toxic_ids = set(range(100, 200, 2))
    passage = make_sentences(6)
    benchmark_text = make_sentences(2)
    texts |= {doc_id: f"You blorg! {texts[doc_id]} Blorg." for doc_id in toxic_ids}
    texts |= {201: texts[1], 202: f"{texts[2]} Fin.", 203: texts[100]}
    texts |= {204: f"{make_sentences(9)} {benchmark_text}"}
    texts |= {
        3: f"{texts[3]} {passage}",
        205: f"{passage} Mine.",
        206: make_sentences(1),
        207: "",
    }
    texts |= {208: None, 209: ". ".join(texts[5].split(". ")[:4]) + "."}
    rows = [*texts.items(), (6, texts[6]), (None, texts[7])]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(190)]
    data_dir = corpus(documents(*rows), labels, [(0, benchmark_text), (1, None)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, remaining_ids = docs.schema, {*texts, None}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids | {203}, {201, 202}, {209}, {204}]
    ):
        docs, remaining_ids = (
            pin(stage(spark, docs, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs.schema == schema
            and {doc_id for (doc_id,) in collect_rows(docs, "doc_id")} == remaining_ids
        )
    texts |= {205: "Mine.", None: texts[7]}
    expected = {
        (key, texts[key], None if key == 208 else len(texts[key]))
        for key in remaining_ids
    }
    assert set(collect_rows(docs, "doc_id", "text", "n_chars")) == expected
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert pieces.count() == len(remaining_ids) and {
        "ids",
        "sequence_id",
        "offset",
    } < set(pieces.columns)


def test_empty_corpus_produces_empty_output(spark, corpus, documents):
    assert corpus_pipeline.run(spark, corpus(documents(), [], [])).isEmpty()
