from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import reverse
from tokenizers import Regex, Tokenizer, pre_tokenizers

from starmart.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from starmart.llm.token_files import read_tokens, write_tokens
from starmart.llm.tokenizing import PieceEncoder, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import TextGenerator, documents, generate_edge_case_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.,'|<>~=\xa0\x85\x1c\x00 　̸́Σİ漢\U0001f600",
    "  ",
    "'s",
    "'re",
    "<|endoftext|>",
    "word",
]


def generate_edge_case_text(generator, max_fragments=40):
    return "".join(
        generator.choices(EDGE_CASE_FRAGMENTS, k=generator.randint(0, max_fragments))
    )


def assert_encodes_like(tokenizer, texts):
    encoded = PieceEncoder(tokenizer.to_str(), slots=1024).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in np.split(encoded.ids, encoded.text_ids[1:-1])
    ] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_piece_encoder_matches_tokenizer_on_cache_overflow(name):
    generator = TextGenerator(1)
    assert_encodes_like(
        Tokenizer.from_file(get_tokenizer_path(name)),
        [generate_edge_case_text(generator) for _ in range(5000)],
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_piece_encoder_matches_tokenizer_on_unicode_letters(name):
    # Some of these letters, such as the dotted capital I, decompose under normalisation and split one word into several.
    letters = [
        chr(code_point)
        for code_point in [*range(0x3400), *range(0xF900, 0x12000)]
        if chr(code_point).isalpha()
    ]
    texts = [f"a {letter}\nb{letter}c {letter}d" for letter in letters]
    assert_encodes_like(Tokenizer.from_file(get_tokenizer_path(name)), texts)


def test_falls_back_to_whole_texts_when_tokenizer_merges_across_pieces():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZERS[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(".{1,7}"), "isolated")
    assert_encodes_like(
        tokenizer, [TextGenerator(seed).prose(30) for seed in range(20)]
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 1, 7]) | st.integers(0, MAX_ID), max_size=60))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def generate_markov_ids(order):
    """Generate 6-bit ids, each determined by the previous ``order`` ids with 90% probability."""
    rng = np.random.default_rng(order)
    transitions = rng.permuted(np.tile(np.arange(64), (64, 1)), axis=1).tolist()
    ids = [0, 1]
    for draw in rng.integers(640, size=200_000).tolist():
        ids.append(draw if draw < 64 else transitions[ids[-2] * (order - 1)][ids[-1]])
    return np.array(ids)


@pytest.mark.parametrize(
    ("make_ids", "most_bits"),
    [
        (lambda: np.random.default_rng(0).integers(MAX_ID + 1, size=1_000_001), 21),
        (lambda: np.random.default_rng(0).geometric(0.5, 200_000), 2.4),
        (lambda: generate_markov_ids(1), 1.5),
        (lambda: generate_markov_ids(2), 1.8),
        (lambda: np.full(200_000, 5), 0.25),
    ],
    ids=["random", "order 0", "order 1", "order 2", "constant"],
)
def test_compression_rate_for_each_context_order(make_ids, most_bits):
    ids = make_ids()
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    assert 8 * len(block) / len(ids) < most_bits


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(40))
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)
    with pytest.raises(ValueError, match="Token ids"):
        encode_block(np.array([MAX_ID + 1]))


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    generator = TextGenerator(1)
    tokenizer_path = get_tokenizer_path(TOKENIZERS[0])
    tokens_dir = str(tmp_path / "tokens")
    rows = [
        (doc_id, generate_edge_case_text(generator, 200))
        for doc_id in generator.sample(range(999), 150)
    ] + generate_edge_case_rows(generator, 1000)
    write_tokens(
        documents(spark, rows), tokens_dir, tokenizer_path, end_id=1, block_ids=3000
    )
    actual = sorted(read_tokens(spark, tokens_dir).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    blocks_df = spark.read.parquet(tokens_dir)
    assert blocks_df.count() > blocks_df.select("part").distinct().count() == 3

    blocks_df.withColumn("doc_ids", reverse("doc_ids")).write.parquet(
        corrupt_dir := str(tmp_path / "damaged")
    )
    with pytest.raises(PythonException, match="index of a token block"):
        read_tokens(spark, corrupt_dir).collect()


def test_empty_input_writes_no_blocks(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(TOKENIZERS[0]),
        end_id=1,
    )
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []
