"""Built-in corpus jobs, each taking a Spark session and the directory of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_contamination
from martwright.llm.licenses import scan_licenses
from martwright.llm.near_duplicates import near_duplicate_groups
from martwright.llm.packing import pack_pieces, tokenize_into_pieces
from martwright.llm.repeated_spans import remove_repeated_spans
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import tokenizer_path
from martwright.llm.toxicity import fit_toxicity
from martwright.llm.url_filters import filter_urls
from martwright.llm.warc import read_warc, write_warc
from martwright.operators.skew import lookup_join
from martwright.sources.tables import table_path
from martwright.storage import pin, create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 0.85 similarity on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document and benchmark item pairs with an item containment of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report how much was removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs.select("doc_id", "text"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares, with the position and text of each notice."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those over 512 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to trees trained on them."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.tvf.inline(rules).toDF("verdict", "host", "path")
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences; return positions and token ID CRC-32s."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to a scratch directory, then read back each record's metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = create_scratch_folder(spark).path
    write_warc(pages.select("page_id", "url", F.col("html").alias("payload")), warc_dir)
    records = pin(
        read_warc(spark, warc_dir).select(
            "page_id",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("response"),
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response)
    targets = responses.select(
        "response", "payload_bytes", F.col("page_id").alias("refers_to")
    )
    revisits = lookup_join(
        records.where(~is_response).drop("payload_bytes"), targets, "response"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = model.score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


JOBS = (
    near_duplicates,
    benchmark_leaks,
    texts_without_repeats,
    declared_licenses,
    token_counts,
    url_verdicts,
    packed_pieces,
    archived_pages,
    toxicity_scores,
)
