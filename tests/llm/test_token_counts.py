import pytest
from tokenizers import Tokenizer

from starmart.llm.token_counts import EDITS_TYPE, count_tokens
from starmart.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_files import TOKENIZERS, generate_edge_case_text


def apply_edits(text, edits):
    text = text or ""
    for start, length, replacement in filter(None, edits or ()):
        if start is not None:
            text = (
                text[: max(start, 0)]
                + (replacement or "")
                + text[max(start + max(length or 0, 0), 0) :]
            )
    return text


def make_token_counter(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_incremental_counts_match_full_retokenization(spark, name):
    rng = TextGenerator(1)
    count = make_token_counter(name)

    def make_edit():
        replacement = generate_edge_case_text(rng, rng.choice([0, 1, 3, 3, 3, 3000]))
        return rng.randint(-5, 900), rng.choice([-1, 0, 0, 1, 1, 5, 300]), replacement

    rows = [
        (
            doc_id,
            generate_edge_case_text(rng, 600),
            [make_edit() for _ in range(doc_id % 30)],
        )
        for doc_id in range(200)
    ]
    edge_case_edits = [
        None,
        (None, 1, "x"),
        (2, None, None),
        (10**12, 10**12, " end"),
        (40, 3, "é"),
    ]
    rows += [(*row, edge_case_edits) for row in generate_edge_case_rows(rng, 1000)]
    rows += [(-9, "no edits", None), (-8, "all gone", [(0, 99, "")])]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            rows, f"doc_id long, text string, changes {EDITS_TYPE}"
        ).coalesce(2)
    )
    result = count_tokens(docs, get_tokenizer_path(name), "changes")
    expected = [
        (doc_id, edited := apply_edits(text, edits), count(edited), count(text))
        for doc_id, text, edits in rows
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_tokens", "n_tokens_before").collect(),
        expected,
    )


def test_stored_tree_limits_retokenization_to_edited_region(spark):
    path = get_tokenizer_path(TOKENIZERS[1])
    count = make_token_counter(TOKENIZERS[1])
    text = TextGenerator(1).prose(20_000)
    tree = count_tokens(documents(spark, [(1, text)]), path).first().tree
    edits = [(70_001, 9, "a correction")]
    # Change text far from the edit without updating the tree, to verify that this region is not retokenized.
    rows = [
        (1, text, tree),
        (2, "x" * 500 + text[500:], tree),
        (3, text[:-1], tree),
        (4, text, None),
    ]
    schema = f"doc_id long, text string, tree binary, edits {EDITS_TYPE}"
    docs = spark.createDataFrame([(*row, edits) for row in rows], schema)
    result = sorted(count_tokens(docs.coalesce(1), path, "edits", "tree").collect())
    assert [row.n_tokens for row in result] == [
        count(apply_edits(doc, edits)) for doc in (text, text, text[:-1], text)
    ]
    assert max(row.n_chars_reencoded for row in result) < 500


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(TOKENIZERS[0])).collect()
        == []
    )
