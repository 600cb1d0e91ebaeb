from collections import Counter

import numpy as np
import pytest

from starmart.llm import repeats
from starmart.llm.repeats import Keys, find_repeated_positions
from starmart.llm.words import Words
from tests.llm.corpora import TextGenerator, documents, split_words


@pytest.mark.parametrize("fan_out", [4, 100])
def test_finds_repeats_with_direct_and_two_level_bucketing(spark, monkeypatch, fan_out):
    def extract_word_keys(batch):
        words = Words(batch["text"])
        doc_indices, starts = words.window_starts(1)
        hashes = (words.window_hashes(1, seed) for seed in (0, 1))
        return Keys(
            *hashes,
            np.asarray(batch["doc_id"])[doc_indices],
            starts - words.bounds[doc_indices]
        )

    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = TextGenerator(1)
    rows = [(doc_id, "hot " * (doc_id % 3) + rng.prose(30)) for doc_id in range(600)]
    result = find_repeated_positions(
        documents(spark, rows),
        extract_word_keys,
        19 * repeats.KEYS_PER_BUCKET,
        screening=False,
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    expected = {
        doc_id: [i for i, word in enumerate(split_words(text)) if counts[word] > 1]
        for doc_id, text in rows
    }
    assert sorted(result.collect()) == [
        (doc_id, positions) for doc_id, positions in expected.items() if positions
    ]
