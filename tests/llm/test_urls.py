"""Tests for URL allow and block rules. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from starmart.llm.bloom_cascade import build_cascade, build_cascades
from starmart.llm.urls import evaluate_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import lower, with_conflicting_columns


def run_judge_urls(spark, pages, rules, **options):
    tables = (pages, "page_id long, url string"), (
        rules,
        "host string, path string, verdict string",
    )
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(*table).checkpoint())
        for table in tables
    )
    return evaluate_url_rules(*input_dfs, **options)


def brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (
            len(rule_host + (path_prefix or "")),
            len(rule_host),
            verdict,
            lower(rule_host) + (path_prefix or ""),
        )
        for rule_host, path_prefix, verdict in rules
        if rule_host and verdict in ("allow", "block")
        if f".{lower(host)}".endswith(f".{lower(rule_host)}")
        and path.startswith(path_prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return lower(host), path, rule, verdict


def test_verdicts_match_brute_force_without_join(spark):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            [
                *rng.choices(["a", "b", "ab", "B", "É"], k=rng.randint(1, max_labels)),
                "test",
            ]
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/X", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(3), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("c.test", None, "block"),
        ("test", "/", None),
        *rules[:9],
    ]
    urls = [
        f"https://{generate_host(5)}{generate_path()}{rng.choice(['', '?q=/x', '#/x', '?u=http://a.test/'])}"
        for _ in range(2000)
    ]
    urls += [None, "", "a.test/x", "://", "x://C.test", "x://c.test:80/"]
    urls.append("x://" + "a." * 50_000 + "c.test" + "/x" * 50_000)
    pages = [*enumerate(urls), (None, urls[0]), (0, urls[0])]
    result_df = run_judge_urls(spark, pages, rules)
    assert_same_rows(
        result_df.collect(),
        [(page_id, *brute_force(url, rules)) for page_id, url in pages],
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_cascade_is_compact_and_exact_over_universe(spark):
    universe_df = spark.range(300_000).selectExpr("id % 200000 AS key")
    members_df = spark.range(0, 220_000, 11).toDF("key")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * members_df.count()
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("key % 11 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_large_key_set_is_sharded_into_cascades_within_max_bytes(spark):
    universe_df = spark.range(4000).toDF("key")
    members_df = spark.range(0, 4000, 8).toDF("key")
    cascades = list(build_cascades(members_df, universe_df, max_bytes=450))
    assert len(cascades) > 1
    assert all(
        sum(level.words.nbytes for level in cascade.levels) <= 450
        for cascade in cascades
    )
    match_count = sum(cascade.contains(col("key")).cast("int") for cascade in cascades)
    assert universe_df.filter(match_count != expr("int(key % 8 = 0)")).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        next(build_cascades(members_df, universe_df, max_bytes=1))


def test_longest_rule_takes_precedence_across_cascades(spark):
    verdicts = {"/": "block", "/a/": "allow", "/a/b/": "block"}
    rules = [(f"h{i}.test", *rule) for i in range(160) for rule in verdicts.items()]
    pages = [
        *enumerate(
            [
                None,
                *(f"x://w.h{i}.test{path}c" for i in range(200) for path in verdicts),
            ]
        )
    ]
    result_df = run_judge_urls(spark, pages, rules, max_bytes=224)
    assert "greatest" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        result_df.collect(),
        [(page_id, *brute_force(url, rules)) for page_id, url in pages],
    )


def test_handles_empty_pages_or_rules(spark):
    assert run_judge_urls(spark, [], [("a.test", "/", "block")]).collect() == []
    assert run_judge_urls(spark, [(1, "x://a.test/")], []).collect() == [
        (1, "a.test", "/", None, "allow")
    ]
