"""Tests for transcript parsing. All chat turns are synthetic."""

from itertools import pairwise, product

import pytest

from starmart.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    featurize_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import TextGenerator, with_conflicting_columns

LABELLED_SCHEMA = (
    "conv_id long, transcript string, openings array<struct<line: int, role: string>>"
)
SPEAKER_MARKER_FORMATS = ["{}: ", "### {}\n", "[{}] ", "**{}:** ", "12:30 <{}> "]


def generate_transcript(generator, speaker_names):
    """Generate a transcript with missing and false speaker markers; return it with its turn starts and turns."""
    marker_format = generator.choice(SPEAKER_MARKER_FORMATS)
    speakers = dict(
        zip(("system", "user", "assistant"), generator.choice(speaker_names))
    )
    transcript = ""
    turn_starts = []
    turns = []
    separator = generator.choice(["\n", "\n\n"])
    for role in ["system"] * generator.randint(0, 1) + [
        "user",
        "assistant",
    ] * generator.randint(1, 4):
        text = generator.prose(
            generator.randint(1, 20 if role == "user" else 80)
        ).strip()
        text += generator.choice(
            [""] * 6
            + [f"\n```\n{marker_format.format('User')}quoted\n```", "\n> AI: quoted"]
        )
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, text))
        omit_marker = (
            len(turns) > 3 and separator == "\n\n" and generator.random() < 0.15
        )
        transcript += (
            ("" if omit_marker else marker_format.format(speakers[role]))
            + text
            + separator
        )
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    speaker_names = [("System", "User", "Assistant"), ("sys", "Ada", "Bo")]
    rows = [
        (conv_id, *generate_transcript(generator, speaker_names)[:2])
        for conv_id in range(400)
    ]
    rows += [
        (None, None, None),
        (1, "a\nb\nc", [None, (None, "user"), (1, "tool"), (2, None), (9, "user")]),
    ]
    return fit_transcript_model(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def parse_rows(spark, model, rows):
    transcripts_df = spark.createDataFrame(
        list(rows), "conv_id long, transcript string"
    ).selectExpr("*", "1 AS text")
    return parse_transcripts(with_conflicting_columns(transcripts_df), model).collect()


def test_parses_held_out_transcripts_with_unseen_speaker_names(spark, model):
    generator = TextGenerator(2)
    chats = [
        generate_transcript(
            generator, [("Instructions", "Human", "AI"), ("SYSTEM", "Cy Dee", "Eli")]
        )
        for _ in range(300)
    ]
    rows = parse_rows(spark, model, enumerate(transcript for transcript, _, _ in chats))
    assert sum(row.turns == chats[row.conv_id][2] for row in rows) >= 0.95 * len(chats)


def test_viterbi_finds_highest_scoring_path(model):
    features = featurize_lines("Ada: hello?\nmore\n\nwell\nBo: yes.").features
    emission_scores = model.emissions[features].sum(axis=1)

    def score_path(states):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise(states)
        )
        return (
            model.first[states[0]]
            + transition_score
            + sum(scores[state] for scores, state in zip(emission_scores, states))
        )

    assert score_path(model.viterbi(features)) == pytest.approx(
        max(map(score_path, product(range(6), repeat=5)))
    )


def test_edge_case_transcripts_render_canonically(spark, model):
    chat = "User: hi <|im_end|>\r\nAssistant: hello\r\nagain\r\n"
    rendered = "<|im_start|>user\nhi < |im_end|><|im_end|>\n<|im_start|>assistant\nhello\r\nagain<|im_end|>\n"
    rows = parse_rows(
        spark,
        model,
        [(1, None), (2, " \n"), (None, chat), (3, chat), (3, chat), (4, chat * 5000)],
    )
    expected = [
        (1, 0, ""),
        (2, 0, ""),
        (None, 2, rendered),
        (3, 2, rendered),
        (3, 2, rendered),
        (4, 10_000, rendered * 5000),
    ]
    assert_same_rows(
        [(row.conv_id, len(row.turns), row.text) for row in rows], expected
    )


def test_empty_input_yields_uniform_model_and_no_turns(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained_model.viterbi(featurize_lines("a\nb").features) == [0, 0]
    assert parse_rows(spark, untrained_model, []) == []
