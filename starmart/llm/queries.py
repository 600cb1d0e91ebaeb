"""Queries that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, sha2

from starmart.llm.decontamination import find_contamination
from starmart.llm.extraction import extract_main_text
from starmart.llm.frames import ROW_KEY
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from starmart.llm.quality import evaluate_quality
from starmart.llm.shingles import SimilarityConfig
from starmart.llm.substrings import remove_repeated_passages
from starmart.llm.token_files import read_tokens, write_tokens
from starmart.llm.tokenizing import get_tokenizer_path
from starmart.llm.urls import evaluate_url_rules
from starmart.runtime import resolve_output_dir

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
BENCHMARK_WINDOW = 10
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 3, 1, 2 and a two-epoch cap per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def export_tokens(
    docs: DataFrame, target_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum, plus the output ``folder``."""
    output_dir = resolve_output_dir(docs.sparkSession, target_dir)
    write_tokens(
        docs,
        output_dir,
        get_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_tokens(docs.sparkSession, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        lit(output_dir).alias("folder"),
    )


def jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of 4-word shingles."""
    return (
        JaccardJoin(read_table(spark, corpus_dir, "documents"), SimilarityConfig(4, 85))
        .components()
        .drop(*ROW_KEY)
    )


def token_file_index(
    spark: SparkSession, corpus_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return the per-document index read back from them."""
    return export_tokens(read_table(spark, corpus_dir, "documents"), target_dir).drop(
        "folder"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, corpus_dir, "documents")).drop(
        "distance", *ROW_KEY
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and return each document's word counts and cleaned text hash."""
    cleaned = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether the URL rules allow or block each web page."""
    return evaluate_url_rules(
        read_table(spark, corpus_dir, "pages"), spark.sql(URL_RULES)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, corpus_dir, "documents")).report()
