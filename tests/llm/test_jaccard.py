from itertools import combinations

import pytest

from starmart.llm import jaccard
from starmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from starmart.llm.shingles import SimilarityConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    lower,
    generate_edge_case_rows,
    get_ngrams,
    split_words,
)


def shingles(text, length):
    words = split_words(lower(text))
    return frozenset(get_ngrams(words, min(length, len(words))) if words else ())


def brute_force(rows, similarity):
    """Compute the expected ``components`` and ``pairs`` rows by comparing every pair of shingle sets."""
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    ids_by_set = {}
    for (doc_id, _), shingle_set in zip(rows, sets):
        ids_by_set.setdefault(shingle_set, set()).update({doc_id} - {None})
    components = {
        shingle_set: {shingle_set} for shingle_set in ids_by_set if shingle_set
    }
    pairs = []
    for a, b in combinations(components, 2):
        intersection = len(a & b)
        union = len(a) + len(b) - intersection
        if 100 * intersection >= similarity.percent * union:
            pairs.append(
                (
                    *sorted([min(ids_by_set[a]), min(ids_by_set[b])]),
                    intersection,
                    intersection / union,
                )
            )
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    def min_doc_id(shingle_sets):
        return min(
            (
                doc_id
                for shingle_set in shingle_sets
                for doc_id in ids_by_set[shingle_set]
            ),
            default=None,
        )

    return [
        (
            doc_id,
            len(s),
            *((min_doc_id(components[s]), min_doc_id([s])) if s else (doc_id, doc_id)),
        )
        for (doc_id, _), s in zip(rows, sets)
    ], pairs


def brute_force_link_counts(rows, similarity):
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    counts = [
        (
            sum(100 * len(a & b) >= similarity.percent * len(a | b) for b in sets) - 1
            if a
            else 0
        )
        for a in sets
    ]
    return [(doc_id, count) for (doc_id, _), count in zip(rows, counts)]


def generate_near_duplicates(rng):
    """Generate star- and chain-shaped clusters of edited copies, plus texts that overlap mainly in boilerplate."""
    texts, boilerplate = [], rng.words(40)
    for size in (6, 30, 120, 300):
        original = chained = rng.words(size)
        for _ in range(12):
            chained = rng.edited(chained, 1) or original
            texts += [chained, rng.edited(original, rng.randint(0, 5))]
    texts += [boilerplate + rng.words(rng.randint(0, 12)) for _ in range(30)]
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 50)]
)
def test_components_and_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    rng = TextGenerator(similarity.percent)
    rows = [
        *enumerate(generate_near_duplicates(rng)),
        *generate_edge_case_rows(rng, 1000),
    ]
    expected_components, expected_pairs = brute_force(rows, similarity)
    join = JaccardJoin(documents(spark, rows), similarity, fragments=5)
    assert len(expected_pairs) > 100
    assert_same_rows(
        [row[:4] for row in join.components().collect()], expected_components
    )
    assert_same_rows(join.pairs().collect(), expected_pairs)
    assert_same_rows(
        join.link_counts().drop("class_id").collect(),
        brute_force_link_counts(rows, similarity),
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = TextGenerator(1).words(20)
    texts = [" ".join(words[:17]), " ".join(words), " ".join(words[4:]), "", ""]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    deduped_df = drop_near_duplicates(docs, SimilarityConfig(1, 85))
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.select("doc_id", "owner").collect()) == [
        (doc_id, "extra") for doc_id in (0, 2, 3, 4)
    ]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = TextGenerator(2)
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    original = rng.words(200)
    rows = [(doc_id, " ".join(rng.edited(original, 1))) for doc_id in range(1500)]
    assert JaccardJoin(documents(spark, rows)).components().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 5 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
