import re

import pyarrow as pa
import pytest

from starmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    choose_kgram_length,
    winnow,
)
from starmart.llm.words import Words
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    lower,
    generate_edge_case_rows,
    get_ngrams,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(2)
    )


def brute_force(rows, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in items:
        for ngram in filter(
            None, get_ngrams(tokenize(text), min(window, len(tokenize(text))))
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(item_ids - {None})


@pytest.mark.parametrize(("window", "per_pass"), [(10, 10**6), (5, 150)])
def test_contamination_matches_brute_force(spark, window, per_pass):
    rng = TextGenerator(window)
    passages = [rng.words(size) for size in (1, 3, 9, 10, 11, 60, 200)] + [
        rng.choices("ab", k=80),
        ["la"] * 30,
    ]
    items = [
        *enumerate(map(" ".join, passages), 8),
        (None, "one"),
        (1, None),
        (2, "?!"),
        (3, " ".join(passages[5])),
    ]
    texts = []
    for _ in range(150):
        words = []
        for passage in rng.choices(passages, k=rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(len(passage))])
            words += passage[start : start + rng.choice([window - 1, window, 25])]
            words += rng.words(rng.randint(0, 2))
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(words).replace("a", rng.choice("aA"))
        )
    rows = [*enumerate(texts), (None, texts[0]), *generate_edge_case_rows(rng, 1000)]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items * 2), window, per_pass
    ).collect()
    actual = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in result
    ]
    assert_same_rows(actual, brute_force(rows, items, window))


def test_winnowing_selects_a_third_of_kgrams_and_covers_every_window():
    positions, _ = winnow(Words(pa.array([TextGenerator(1).prose(30_000)])), 10)
    assert len(positions) == pytest.approx(10_000, rel=0.05)
    assert max(positions[1:] - positions[:-1]) == 10 - choose_kgram_length(10) + 1


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark,
        [
            (1, "So: what is two, plus two?"),
            (None, "what is two plus two"),
            (None, "two plus two"),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "What is two plus two?")]))
    assert clean_df.collect() == docs.filter("text = 'two plus two'").collect()


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert [row[:5] for row in result] == [(1, 2, 0, [], [])][: len(rows)]
