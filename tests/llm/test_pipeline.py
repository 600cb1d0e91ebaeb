from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.token_files import read_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents


def write_corpus(spark, folder, rows, items):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = TextGenerator(1)
    clean = [(doc_id, rng.prose(200), "en", "ab"[doc_id % 2]) for doc_id in range(40)]
    clean += [(None, rng.prose(200), None, None), (40, rng.prose(30_000), "en", "a")]
    question = rng.prose(12)
    # The last text is deliberately corrupted.
    low_quality = [
        (doc_id, text, "en", "a")
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, "### ".join(rng.words(99))], 100
        )
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1], "en", "a"),
        (201, clean[2][1] + " again", "en", "b"),
    ]
    leaked = [(300, rng.prose(99) + question + rng.prose(99), "en", "a")]
    folder = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + leaked, [(1, question)]
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], folder).write.parquet(f"{folder}/{name}")
        results.append(spark.read.parquet(f"{folder}/{name}"))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    id_counts = [
        Counter(row.doc_id for row in result.collect()) for result in results[1:]
    ]
    filtered, deduped, decontaminated, mixed, encoded = id_counts
    for actual, expected in (
        (filtered, clean + duplicates + leaked),
        (deduped, clean + leaked),
        (decontaminated, clean),
    ):
        assert actual == Counter(row[0] for row in expected)
    assert (
        set(mixed) == set(decontaminated)
        and set(mixed.values()) <= {1, 2}
        and mixed[1] == mixed[None] == 2
    )
    assert (
        encoded
        == mixed
        == Counter(
            row.doc_id
            for row in read_tokens(spark, results[-1].first().folder).collect()
        )
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_rows_with_null_or_empty_text(spark, tmp_path, stage):
    docs = documents(
        spark,
        [(None, None, None, None), (1, "", "en", None), (2, "two words", None, None)],
    )
    folder = write_corpus(spark, tmp_path, [], [(None, None)])
    assert {row.doc_id for row in stage(spark, docs, folder).collect()} == {None, 1, 2}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
