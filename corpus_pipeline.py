"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. The first stage drops null and empty texts; when run standalone, later
stages treat them as having no words. Long texts are not truncated, the second stage removes
duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.frames import staged
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.quality import drop_low_quality
from starmart.llm.queries import (
    BENCHMARK_WINDOW,
    export_tokens,
    read_table,
    plan_standard_mix,
)
from starmart.llm.shingles import SimilarityConfig


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return plan_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new shared directory and return each row's location in them."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
