"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv
import random
from datetime import datetime

import pytest

from starmart.plans.ingest import (
    ingest_csv_files,
    ingest_review_csv,
    get_quarantine_table,
)
from tests.comparison import assert_same_rows
from tests.exports import write_export

BAD_REVIEWS = {
    'r,o,5,"never closed,,': "broken_quoting",
    'r,o,5,stray"quote,,': "broken_quoting",
    "r,o,5,,": "wrong_field_count",
    "r,o,5,,,,": "wrong_field_count",
    "," * 30_000: "wrong_field_count",
    '"r","o","+5",,,': "bad_value: review_score",
    "r,o,32768,,,": "bad_value: review_score",
    "r,o,5,,,2023-02-30 10:00:00": "bad_value: review_created_at",
}


def collect_quarantined_records(spark, target_dir):
    return (
        get_quarantine_table(spark, target_dir)
        .read()
        .select("record_text", "reason")
        .collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_comments_with_special_characters_round_trip(spark, tmp_path, line_end):
    rng = random.Random(3)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "null",
        "ó",
        "\U0001f600",
        "\0",
    ]
    comments = [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 3, 8]))) for _ in range(3000)
    ] + ['x"\n' * 400_000]
    created_at = datetime(2023, 3, 12, 2, 30)
    rows = [
        (f"r{i}", "o", 5, rng.choice(comments[:99]), text, created_at)
        for i, text in enumerate(comments)
    ]
    with open(tmp_path / "reviews.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(rows)
    paths = {"raw_order_reviews": str(tmp_path / "reviews.csv")}
    assert_same_rows(
        ingest_csv_files(
            spark, paths, str(tmp_path / "typed"), line_end=line_end
        ).reviews.collect(),
        rows,
    )


def test_quarantines_malformed_landing_records_and_loads_valid_ones(spark, tmp_path):
    texts = [text for malformed in BAD_REVIEWS for text in (malformed, "good,o,05,,,")]
    records = [(i, "raw_order_reviews", "a.csv", text) for i, text in enumerate(texts)]
    source_dir = write_export(tmp_path, landing_records=records)
    target_dir = str(tmp_path / "typed")
    for _ in range(2):
        reviews_df = ingest_review_csv(spark, source_dir, target_dir)
        assert reviews_df.collect() == [("good", "o", 5, None, None, None)] * len(
            BAD_REVIEWS
        )
        assert_same_rows(
            collect_quarantined_records(spark, target_dir), BAD_REVIEWS.items()
        )


def test_single_line_mode_applies_same_validation_across_file_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_created_at"
    lines = [
        header,
        "",
        *BAD_REVIEWS,
        *(f'r{i},o,1," a ""b"", c",,' for i in range(500)),
    ]
    (tmp_path / "reviews.csv").write_text("\r\n".join(lines), newline="")
    target_dir = str(tmp_path / "typed")
    ingested = ingest_csv_files(
        spark,
        {"raw_order_reviews": str(tmp_path / "reviews.csv")},
        target_dir,
        multi_line=(),
    )
    assert_same_rows(
        ingested.reviews.collect(),
        [(f"r{i}", "o", 1, ' a "b", c', None, None) for i in range(500)],
    )
    assert_same_rows(
        collect_quarantined_records(spark, target_dir), BAD_REVIEWS.items()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unclosed_quote_in_file_quarantines_only_affected_record(
    spark, tmp_path, line_end
):
    comments = [None] * 600 + [None, "two\nlines", "a, b", 'said "so"'] * 100
    fields = [
        '"' + comment.replace('"', '""') + '"' if comment else ""
        for comment in comments
    ]
    lines = [f"r{i},o,5,,{field}," for i, field in enumerate(fields)] + [
        "last,o,1,,,"
    ] * 2
    malformed_lines = {
        10: 'x,o,5,,"never closed,',
        700: 'y,o,5,"nor this,,',
        1002: '"z,o,5,,,',
    }
    for index, line in malformed_lines.items():
        lines.insert(index, line)
    (tmp_path / "reviews.csv").write_text(line_end.join([*lines, ""]), newline="")
    paths = {"raw_order_reviews": str(tmp_path / "reviews.csv")}
    target_dir = str(tmp_path / "typed")
    reviews_df = ingest_csv_files(spark, paths, target_dir, line_end=line_end).reviews
    expected = [(f"r{i}", comment) for i, comment in enumerate(comments)] + [
        ("last", None)
    ] * 2
    assert_same_rows(
        reviews_df.select("review_id", "review_comment_message").collect(), expected
    )
    assert_same_rows(
        collect_quarantined_records(spark, target_dir),
        [(line, "broken_quoting") for line in malformed_lines.values()],
    )
