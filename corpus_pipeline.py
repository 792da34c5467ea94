"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the corpus tables.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jobs import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.packing import pack_pieces, tokenize_into_pieces
from martwright.llm.repeated_spans import drop_repeated_spans
from martwright.llm.tokenizing import tokenizer_path
from martwright.llm.toxicity import fit_toxicity
from martwright.storage import pin


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. No-op if there are no labels."""
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a 0.8 similarity threshold, keeping the lowest ID in each group.

    Rows with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans after their first occurrence and drop any documents left empty."""
    deduplicated = drop_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Rows with no words or a null ID are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token IDs and position.

    Empty text produces only the end token.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
