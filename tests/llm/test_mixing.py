from collections import Counter

import pytest

from starmart.llm.mixing import assign_cyclic_weights, plan_mix, water_fill
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, split_words


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (30, [10, 10, 10, 0]),
        (150, [20, 60, 70, 0]),
        (60, [20, 20, 20, 0]),
        (9999, [20, 60, 2000, 0]),
        (0, [0] * 4),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, budget, targets):
    sources = spark.sql(
        "VALUES (10, 1D), (30, 1D), (1000, 1D), (2000, 0D) AS sources(source_size, weight)"
    )
    assert [
        row.target for row in sorted(water_fill(sources, budget, 2).collect())
    ] == pytest.approx(targets)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "\U0001f600", None]
    docs = documents(spark, [(1, "", "en", name) for name in reversed(names)])
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_samples_each_source_to_within_half_a_document_of_target(spark):
    rng = TextGenerator(1)
    sources = (
        ["hot"] * 600 + ["mid"] * 200 + [None] * 200 + ["tiny"] * 3 + ["unweighted"] * 5
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, None, "mid") for text in EDGE_CASE_TEXTS]
    rows += [(-1, "twice", "en", "hot")] * 2 + [(-2, "", "en", "void")]
    docs = documents(spark, rows)
    weights = spark.sql(
        "VALUES ('hot', 1), ('mid', 1), (NULL, 1), ('tiny', 5), ('void', 1), ('absent', 9) AS weights(source, weight)"
    )
    mix = plan_mix(docs, weights, volume=1.0, max_epochs=2)
    report = mix.report().collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in report:
        sampled_sizes[row.source] += row.taken
    share = (source_sizes.total() - 2 * source_sizes["tiny"]) / 3
    targets = {
        "hot": share,
        "mid": share,
        None: share,
        "tiny": 2 * source_sizes["tiny"],
        "void": 0,
        "unweighted": 0,
    }
    assert len(report) == len(rows)
    assert {row.source: row.source_size for row in report} == source_sizes
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=20)
    for source, copies in {"hot": {0, 1}, "mid": {1, 2}, "tiny": {2}}.items():
        assert {row.copies for row in report if row.source == source} == copies

    mixed = mix.documents()
    assert mixed.exceptAll(docs.union(docs)).isEmpty()
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        r.doc_id for r in report for _ in range(r.copies)
    )
    assert_same_rows(
        plan_mix(docs.repartition(5), weights, 1.0, 2).report().collect(), report
    )
    assert set(plan_mix(docs, weights, 1.0, 2, seed=1).report().collect()) != set(
        report
    )


@pytest.mark.parametrize("rows", [[], [(1, "word " * 300_000)]])
def test_mix_handles_empty_input_and_keeps_long_documents_intact(spark, rows):
    docs = documents(spark, rows)
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, [1]), volume=3).documents().collect()
        == docs.collect() * 3
    )
