"""Test the queries on a realistic corpus, comparing against reference SQL where the result can be expressed in SQL."""

import html
import re

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from starmart.llm import queries
from starmart.statements import load_statement
from tests.comparison import assert_same_rows

STATEMENTS = {
    "jaccard_components": queries.jaccard_components,
    "benchmark_contamination": queries.benchmark_contamination,
    "quality_counts": queries.quality_verdicts,
    "repeated_passages": queries.repeated_passages,
    "url_verdicts": queries.url_verdicts,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(load_statement(name))
    assert_same_rows(
        STATEMENTS[name](spark, sample_dir).select(expected.columns).collect(),
        expected.fetchall(),
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir):
    df = queries.quality_verdicts(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_page_texts_match_article_element_text(spark, sample_dir):
    def extract_article(page_html):
        inner_html = page_html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row.page_id, extract_article(row.html))
        for row in queries.read_table(spark, sample_dir, "pages").collect()
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text").collect(),
        expected,
    )
