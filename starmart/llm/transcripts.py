"""Parse plain-text chat transcripts into canonical turns with a hidden Markov model (HMM).

Each line has a hidden state: a role, and whether the line starts or continues a turn. The observations
are speaker marker and layout features. Viterbi decoding combines them with role transition probabilities
to resolve unknown speaker names, missing markers, and false-positive markers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    replace,
    struct,
    transform,
)

from starmart.llm.batches import sizes_to_offsets, map_texts
from starmart.llm.frames import text_or_empty

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions"),
    "user": ("user", "human", "customer", "you", "me", "q", "question", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
}
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w'-]{0,19}(?: [\w'-]{1,20})?)"
# Speaker markers: "### Name", "**Name:**", "[Name]", "<Name>" or "<|name|>", and "Name:", after an optional timestamp.
_MARKER_STYLES = (
    rf"#{{1,4}} ?{_SPEAKER_NAME_PATTERN}(?::|\s*$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>:?",
    rf"{_SPEAKER_NAME_PATTERN}:(?=\s|$)",
)
_MARKER_PATTERN = re.compile(
    r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?(?:" + "|".join(_MARKER_STYLES) + ") ?"
)
_ROLE_INDEX_BY_ALIAS = {
    alias: index
    for index, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases
}

# States are encoded as 2 * role index, plus 1 for a continuation line.
_N_STATES = 2 * len(ROLE_ALIASES)
# Offsets from the cardinality of each ``featurize_lines`` feature: speaker, context, length and final punctuation.
_FEATURE_OFFSETS = sizes_to_offsets(np.array([len(ROLE_ALIASES) + 4, 20, 7, 4]))
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class TranscriptLines(NamedTuple):
    """The text, marker end offset and features of each line in a transcript."""

    texts: list[str]
    marker_ends: list[int]
    features: np.ndarray


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: initial state (``first``), ``transitions``, and ``emissions`` per feature value."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence. Ties resolve to the lower state index."""
        emission_scores = self.emissions[features].sum(axis=1)
        scores = self.first + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + line_scores
        states = [int(scores.argmax())]
        for backpointer in reversed(backpointers):
            states.append(int(backpointer[states[-1]]))
        return states[::-1]


def fit_transcript_model(
    labelled: DataFrame, smoothing: float = 0.5
) -> TranscriptModel:
    """Fit the HMM from state and feature counts over the ``transcript`` and ``openings`` columns.

    ``openings`` lists the zero-based start ``line`` and ``role`` of every turn. Lines before the first turn
    and turns with a null or unknown role are skipped. Without any labels, all states are equally likely.
    """
    rows = labelled.select(text_or_empty("transcript"), "openings")
    cell_counts = (
        map_texts(
            rows, _count_states_and_features, "cell long, count long", "transcript"
        )
        .groupBy("cell")
        .sum("count")
    )
    counts = np.full((1 + _N_STATES + _FEATURE_OFFSETS[-1], _N_STATES), smoothing)
    for flat_index, count in cell_counts.collect():
        counts.flat[flat_index] += count
    transitions = counts[: 1 + _N_STATES]
    emission_counts = counts[1 + _N_STATES :]
    # A continuation line must have the same role as the previous line. Row 0 is the start of a transcript.
    from_row, to_state = np.indices(transitions.shape)
    allowed = (to_state % 2 == 0) | ((from_row - 1) // 2 == to_state // 2)
    transitions = np.where(
        allowed,
        np.log(transitions / (transitions * allowed).sum(axis=1, keepdims=True)),
        -np.inf,
    )
    emissions = [
        np.log(feature / feature.sum(axis=0))
        for feature in np.split(emission_counts, _FEATURE_OFFSETS[1:-1])
    ]
    return TranscriptModel(transitions[0], transitions[1:], np.concatenate(emissions))


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, keep: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Parse each ``transcript`` and return the ``keep`` columns, its ``turns`` and their canonical ``text``.

    Each turn has a ``role`` and a ``text`` stripped of its marker and surrounding whitespace. A null or blank
    transcript yields no turns and an empty text; long transcripts are not truncated. Rows are processed
    independently without a shuffle, so duplicate rows and null IDs are preserved. Other columns are
    ignored, and empty input produces an empty result.
    """
    rows = transcripts.select(struct(*keep).alias("kept"), text_or_empty("transcript"))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, turns array<struct<role: string, text: string>>"
    parsed = map_texts(rows, partial(_parse_batch, model=model), schema, "transcript")
    return parsed.select("kept.*", "turns", render_turns(col("turns")).alias("text"))


def render_turns(turns: Column) -> Column:
    """Wrap each turn in ``TURN_START`` and ``TURN_END``.

    To prevent injection, these tokens are escaped with a space after "<" when they occur in the text.
    """

    def render_turn(turn: Column) -> Column:
        text = turn["text"]
        for token in (TURN_START, TURN_END):
            text = replace(text, lit(token), lit(token.replace("<", "< ")))
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def featurize_lines(transcript: str) -> TranscriptLines:
    """Split a transcript on line feeds and extract four categorical features per line.

    The features are speaker, context, length bucket and final punctuation. The *speaker* is none, a known
    role alias, or the first, second or any later unknown name. The *context* encodes whether the transcript
    uses markers, whether the previous line is blank, and the line type: plain, blank, fenced code, marked
    in the dominant style, or marked in another style.
    """
    texts = transcript.split("\n")
    markers = []
    fenced_flags = []
    in_fence = False
    remaining_fences = transcript.count("```") // 2 * 2
    for text in texts:
        markers.append(None if in_fence else _MARKER_PATTERN.match(text))
        fenced_flags.append(in_fence)
        fence_count = min(text.count("```"), remaining_fences)
        in_fence = in_fence ^ (fence_count % 2 == 1)
        remaining_fences = remaining_fences - fence_count
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_style = (
        markers[0].lastindex
        if markers[0]
        else max(style_counts, key=style_counts.get, default=None)
    )

    unknown_speakers = {}
    features = []
    after_blank = True
    for text, marker, is_fenced in zip(texts, markers, fenced_flags):
        body = text[marker.end() :].strip() if marker else text.strip()
        speaker = 0
        line_type = 2 if is_fenced else 0 if body else 1
        if marker and marker.lastindex != dominant_style:
            line_type = 4
        elif marker:
            line_type = 3
            name = marker[marker.lastindex].lower()
            if name in _ROLE_INDEX_BY_ALIAS:
                speaker = 1 + _ROLE_INDEX_BY_ALIAS[name]
            else:
                speaker = (
                    1
                    + len(ROLE_ALIASES)
                    + min(unknown_speakers.setdefault(name, len(unknown_speakers)), 2)
                )
        context = (
            4 * line_type
            + 2 * after_blank
            + bool(markers[0] or style_counts[dominant_style] > 1)
        )
        features.append(
            (
                speaker,
                context,
                min((len(body).bit_length() + 1) // 2, 6),
                "?.:".find(body[-1:] or " ") + 1,
            )
        )
        after_blank = line_type == 1
    marker_ends = [marker.end() if marker else 0 for marker in markers]
    return TranscriptLines(
        texts, marker_ends, np.array(features) + _FEATURE_OFFSETS[:-1]
    )


def _count_states_and_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count initial states, transitions and emissions, keyed by flat index into the count matrix.

    The matrix has one column per state, and rows for the start, each previous state and each feature value.
    """
    flat_indices, roles = [], list(ROLE_ALIASES)
    for transcript, openings in zip(
        batch["transcript"].to_pylist(), batch["openings"].to_pylist()
    ):
        role_by_line = {
            opening["line"]: opening["role"] for opening in openings or () if opening
        }
        state, transition_row = None, 0
        for line_index, features in enumerate(
            (featurize_lines(transcript).features + 1 + _N_STATES).tolist()
        ):
            if line_index in role_by_line:
                state = (
                    2 * roles.index(role_by_line[line_index])
                    if role_by_line[line_index] in ROLE_ALIASES
                    else None
                )
            if state is not None:
                flat_indices += [
                    _N_STATES * row + state for row in (transition_row, *features)
                ]
                state, transition_row = state | 1, 1 + state
    unique_indices, counts = np.unique(
        np.array(flat_indices, np.int64), return_counts=True
    )
    return pa.record_batch({"cell": unique_indices, "count": counts})


def _parse_batch(batch: pa.RecordBatch, model: TranscriptModel) -> pa.RecordBatch:
    turns = [
        _parse_turns(transcript.strip(), model)
        for transcript in batch["transcript"].to_pylist()
    ]
    return batch.drop_columns("transcript").append_column(
        "turns", pa.array(turns, _TURNS_TYPE)
    )


def _parse_turns(transcript: str, model: TranscriptModel) -> list[tuple[str, str]]:
    if not transcript:
        return []
    lines = featurize_lines(transcript)
    roles = list(ROLE_ALIASES)
    turns = []
    for text, marker_end, state in zip(
        lines.texts, lines.marker_ends, model.viterbi(lines.features)
    ):
        if state % 2:
            turns[-1][1].append(text)
        else:
            turns.append((roles[state // 2], [text[marker_end:]]))
    return [(role, "\n".join(texts).strip()) for role, texts in turns]
