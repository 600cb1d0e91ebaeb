import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.quality import drop_low_quality, evaluate_quality
from starmart.llm.robust import RobustModel, consistency_factor
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    generate_edge_case_rows,
    get_ngrams,
    split_words,
)


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = get_ngrams(words, 3)
    freqs = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if freqs[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_brute_force_and_outliers_are_detected_per_cohort(spark):
    rng = TextGenerator(1)

    def make_table():
        return " | ".join(rng.words(80))

    phrase = " ".join(rng.words(25))
    edge_cases = [
        "a a a a",
        "x y\nx y\r\nx y\n\n \n \n#",
        *(f"{phrase} {rng.prose(n)} {phrase}" for n in (49, 50)),
    ]
    # Deliberately corrupted texts. At 40% of their cohort, they would be masked under a non-robust estimator.
    outliers = [
        (rng.choice([make_table(), "$$$ ".join(rng.words(90))]), "en", "web")
        for _ in range(40)
    ]
    outliers += [(make_table(), "xx", None), (rng.prose(90), "en", "tables")]
    clean = [(rng.prose(rng.randint(50, 400)), "en", "web") for _ in range(55)]
    clean += [(rng.prose(200), "de", "news") for _ in range(200)] + [
        (make_table(), "en", "tables") for _ in range(80)
    ]
    clean += [(rng.prose(90), None, None), (rng.prose(90), "xx", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(outliers + clean)]
    rows += [*enumerate(edge_cases, 900), *generate_edge_case_rows(rng, 1000)]

    result = evaluate_quality(documents(spark, rows)).collect()
    expected_counts = [(doc_id, *counts(text)) for doc_id, text, *_ in rows]
    expected = [
        (*row, not row[-1] and row[0] not in range(len(outliers)))
        for row in expected_counts
    ]
    assert_same_rows([row[:8] for row in result], expected)


def test_robust_model_recovers_gaussian_parameters_despite_outliers(spark):
    rng = np.random.default_rng(0)
    true_params = {
        "a": ([0, 0], [[1, 0.9], [0.9, 1]]),
        "b": ([3, -2], [[4, -1], [-1, 1]]),
    }
    samples = {
        name: np.vstack(
            [
                rng.multivariate_normal(*params, 6000),
                rng.normal(params[0], 0.1, (300, 2)) + [25, -25],
            ]
        )
        for name, params in true_params.items()
    }
    rows = [
        (name, *point) for name, sample in samples.items() for point in sample.tolist()
    ]
    points = spark.createDataFrame(
        rows, "cohort string, x0 double, x1 double"
    ).checkpoint()
    model = RobustModel([0.01, 0.01])
    estimates = model.fit(points)
    distances_pdf = model.with_distance(points, estimates).toPandas()
    for row in estimates.collect():
        mean = np.array([row.m0, row.m1])
        covariance = np.array([[row.c0_0, row.c1_0], [row.c1_0, row.c1_1]])
        assert mean == pytest.approx(true_params[row.cohort][0], abs=0.25)
        assert covariance == pytest.approx(
            np.array(true_params[row.cohort][1]), rel=0.3
        )
        cohort_pdf = distances_pdf[distances_pdf.cohort == row.cohort]
        residuals = cohort_pdf[["x0", "x1"]].to_numpy() - mean
        squared_distances = (residuals @ np.linalg.inv(covariance) * residuals).sum(
            axis=1
        )
        assert cohort_pdf.distance.to_numpy() ** 2 == pytest.approx(squared_distances)


def test_consistency_factor_matches_closed_form_in_two_dimensions():
    assert consistency_factor(0.5, 2) == pytest.approx(1 / (1 - np.log(2)))


@pytest.mark.parametrize("copies", [0, 30])
def test_keeps_identical_valid_documents_and_preserves_columns(spark, copies):
    docs = documents(
        spark,
        [(doc_id, TextGenerator(1).prose(60)) for doc_id in range(copies)]
        + [(-1, "short")] * copies,
    )
    assert_same_rows(
        drop_low_quality(docs).collect(), docs.where("doc_id >= 0").collect()
    )
