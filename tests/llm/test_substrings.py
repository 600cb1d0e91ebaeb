from collections import Counter

import pytest

from starmart.llm.substrings import iter_doubling_levels, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    generate_edge_case_rows,
    get_ngrams,
    split_words,
)


def brute_force(rows, window):
    tokenized_texts = [split_words(text) for _, text in rows]
    counts = Counter(
        hash(ngram) for words in tokenized_texts for ngram in get_ngrams(words, window)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, window))
            if counts[hash(ngram)] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), cleaned_text


@pytest.mark.parametrize("window", [1, 6, 35])
def test_passage_removal_matches_brute_force(spark, window):
    rng = TextGenerator(window)
    passage = rng.words(100)
    intra_doc_repeat = rng.words(window)
    texts = [
        *(
            rng.words(9) + passage[start : start + size]
            for start, size in [(0, 100), (0, 34), (30, 35), (60, 36)]
        ),
        intra_doc_repeat + rng.words(3) + intra_doc_repeat,
        ["la"] * (window + 1),
        ["lo"] * window,
        [word.upper() for word in passage],
        *(rng.choices("ab", k=60) for _ in range(40)),
    ]
    rows = [
        *enumerate(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *generate_edge_case_rows(rng, 1000),
    ]
    actual = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], row.text)
        for row in remove_repeated_passages(documents(spark, rows), window).collect()
    ]
    assert_same_rows(actual, brute_force(rows, window))


def test_window_length_doubles_until_no_candidates_remain(spark):
    rng = TextGenerator(1)
    passage = rng.words(45)
    docs = documents(
        spark,
        [
            (1, " ".join(passage)),
            (2, " ".join(["two", "words", *passage])),
            (3, rng.prose(99)),
        ],
    )
    levels = {
        length: sorted(row.positions for row in df.collect())
        for length, df in iter_doubling_levels(docs, 20)
    }
    assert levels == {
        length: [list(range(46 - length)), list(range(2, 48 - length))]
        for length in (20, 40)
    }


@pytest.mark.parametrize("rows", [[], [(1, "nothing  here repeats")]])
def test_removes_no_words_when_input_has_no_repeats(spark, rows):
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert result == [(1, 3, 0, [], "nothing here repeats")][: len(rows)]
