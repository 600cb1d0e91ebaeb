"""Quality filtering with two fixed thresholds, then robust outlier detection per language and source.

Uses only DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    to_json,
)

from starmart.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    row_key,
    staged,
    text_or_empty,
    exclude_documents,
)
from starmart.llm.robust import RobustModel

SYMBOL_PATTERN = "[#*$%&|<>]"
# ASCII digits and punctuation.
NON_LETTER_PATTERN = r"[!-@\[-`{-~]"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Maps each feature expression, transformed to be approximately normal, to its minimum assumed spread.
FEATURE_RESOLUTIONS = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "sqrt(n_symbols / greatest(n_words, 1))": 0.06,
    "asin(sqrt(n_non_letters / greatest(word_chars, 1)))": 0.10,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.20,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.20,
}

_TRIGRAMS_SQL = """
    transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))"""
# Sorting makes duplicate trigrams adjacent. Most texts have no duplicates and skip the sort.
_SORTED_TRIGRAMS_SQL = """
    IF(size(array_distinct(trigrams)) = size(trigrams), array(),
       sort_array(transform(trigrams, (trigram, i) -> named_struct('trigram', trigram, 'start', i))))"""
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(sorted, (it, i) -> it.trigram IN (get(sorted, i - 1).trigram, get(sorted, i + 1).trigram)),
        it -> array(it.start, it.start + 1, it.start + 2)))))"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document must have at least ``min_words`` words, have at most ``max_repeat_percent`` percent of
    them in repeated trigrams, and lie within ``max_distance`` robust standard deviations of its
    language and source cohort.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 6.0


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's id, key and ``cohort`` with its ``COUNT_COLUMNS``, ``n_lines`` and ``n_non_letters``."""
    passthrough_columns = ["doc_id", *ROW_KEY, "cohort"]
    texts = docs.select(
        "doc_id",
        *row_key(),
        to_json(array("lang", "source")).alias("cohort"),
        text_or_empty(),
    )
    tokenized = (
        texts.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("trigrams", expr(_TRIGRAMS_SQL))
        .withColumn("sorted", expr(_SORTED_TRIGRAMS_SQL))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_REPEAT_WORDS_SQL),
        "n_lines": size("lines"),
        "n_non_letters": regexp_count("text", lit(NON_LETTER_PATTERN)),
    }
    return tokenized.select(
        *passthrough_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``distance`` and ``ROW_KEY``.

    For each (``lang``, ``source``) cohort, a minimum covariance determinant estimate of the features in
    ``FEATURE_RESOLUTIONS`` is fitted on all documents that pass the fixed thresholds. Outlier masking
    only occurs when outliers make up about half of a cohort. Estimates for small cohorts are shrunk
    towards the corpus-wide estimate.

    A null or empty text has no words and fails the fixed thresholds; rows that fail them have a null
    distance. Long texts are neither truncated nor rejected for their length. A null language or source
    forms its own cohort. Each row is evaluated on its own text, regardless of id. Duplicate rows are
    counted individually and get the same result, and points tied at the boundary of the central half
    are weighted equally. Other columns are ignored, and empty input produces an empty result.
    """
    fail_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    feature_exprs = [
        f"{feature} AS x{i}" for i, feature in enumerate(FEATURE_RESOLUTIONS)
    ]
    features = staged(compute_text_counts(docs)).selectExpr(
        "*", f"{fail_condition} AS base_failed", *feature_exprs
    )
    model = RobustModel(list(FEATURE_RESOLUTIONS.values()))
    return model.with_distance(
        features, model.fit(features.filter("NOT base_failed"))
    ).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"NOT base_failed AND distance <= {rules.max_distance} AS kept",
        "IF(base_failed, NULL, distance) AS distance",
        *ROW_KEY,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))
