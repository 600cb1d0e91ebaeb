"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a segment tree. A leaf stores the character and token counts of a short run of
pre-tokens, and an internal node stores the sums of its children. An edit locates its leaves by character
offset, re-encodes them together with one leaf on either side, and updates their ancestors.
"""

from __future__ import annotations

from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.llm.batches import (
    sizes_to_offsets,
    from_utf8_buffers,
    map_texts,
    concat_ranges,
    to_utf8_buffers,
)
from starmart.llm.frames import text_or_empty
from starmart.llm.tokenizing import (
    PieceEncoder,
    broadcast_tokenizer,
    get_worker_encoder,
)

PIECES_PER_LEAF = 16
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, tree binary, n_tokens long, n_tokens_before long, n_chars_reencoded long"
# Edits may grow a leaf to this many characters before it is split.
_MAX_LEAF_CHARS = 1024


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    edits_col: str | None = None,
    tree_col: str | None = None,
) -> DataFrame:
    """Count the tokens in each ``text`` after applying the edits in ``edits_col`` (of type ``EDITS_TYPE``).

    Edits apply in order: each replaces ``length`` code points at ``start`` in the result of the previous edit.
    Returns each row's ``doc_id``, the edited ``text``, its ``tree``, ``n_tokens``, ``n_tokens_before``
    and the ``n_chars_reencoded`` for the edits. Store the text and tree, and pass the tree's column name as
    ``tree_col`` on the next run to encode only the edited regions. No shuffle is required.

    A null text is treated as empty, and long texts are not truncated. Null edits and edits with a null start
    are skipped; a null length is 0, a null replacement is empty, and out-of-range positions are clamped to
    the text. A tree is rebuilt if it is null or its character count differs from the text length. Rows are
    independent, so null ids, duplicate ids and duplicate rows pass through. Other columns are ignored, and
    empty input produces an empty result.
    """
    inputs = docs.select(
        col("doc_id").cast("long"),
        text_or_empty(),
        (col(tree_col) if tree_col else lit(None).cast("binary")).alias("tree"),
        (col(edits_col) if edits_col else lit(None).cast(EDITS_TYPE)).alias("edits"),
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_texts(
        inputs,
        partial(_count, tokenizer=tokenizer),
        _TOKEN_COUNTS_SCHEMA,
        uses_cache=True,
    )


class SegmentTree:
    """Character and token counts in heap order: node 1 is the root, and the second half of the nodes are leaves."""

    def __init__(self, sums: np.ndarray) -> None:
        self.chars, self.tokens = sums.T.tolist()

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from rows of character and token counts, padded to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int64)
        sums[width : width + len(leaves)] = leaves
        while width := width // 2:
            sums[width : 2 * width] = (
                sums[2 * width : 4 * width : 2] + sums[2 * width + 1 : 4 * width : 2]
            )
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(np.frombuffer(data, "<u4").reshape(2, -1).T)

    def to_bytes(self) -> bytes:
        """Serialize all character sums followed by all token sums as little-endian 32-bit integers."""
        return np.array([self.chars, self.tokens], "<u4").tobytes()

    def around(self, start: int, end: int) -> tuple[range, int, int]:
        """Return the leaves covering ``start`` to ``end``, plus one on each side, and their start and end offsets.

        Pre-token boundaries depend on the adjacent characters. The extra leaves separate the edit
        from the ends of the region, which therefore remain valid boundaries.
        """
        first_leaf, first_offset = self._leaf_at(self._leaf_at(start)[1] - 1)
        last_leaf, last_offset = self._leaf_at(max(end - 1, start))
        last_leaf, last_offset = self._leaf_at(last_offset + self.chars[last_leaf])
        return (
            range(first_leaf, last_leaf + 1),
            first_offset,
            last_offset + self.chars[last_leaf],
        )

    def replace(self, nodes: range, leaves: np.ndarray) -> SegmentTree:
        """Distribute ``leaves`` across ``nodes``, or rebuild the tree from its counts if they would grow too large."""
        rows = leaves.tolist()
        if len(rows) > len(nodes) and leaves[:, 0].sum() > _MAX_LEAF_CHARS * len(nodes):
            old_sums = np.array([self.chars, self.tokens]).T
            spliced = np.concatenate(
                [
                    old_sums[len(old_sums) // 2 : nodes.start],
                    leaves,
                    old_sums[nodes.stop :],
                ]
            )
            return SegmentTree.over(spliced[spliced[:, 0] > 0])
        for i, node in enumerate(nodes):
            chunk = rows[
                i * len(rows) // len(nodes) : (i + 1) * len(rows) // len(nodes)
            ]
            self.chars[node], self.tokens[node] = map(sum, zip((0, 0), *chunk))
        while nodes.start > 1:
            nodes = range(nodes.start // 2, nodes[-1] // 2 + 1)
            for node in nodes:
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        return self

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and the leaf's start offset."""
        chars, node, offset = self.chars, 1, 0
        position = max(min(position, chars[1] - 1), 0)
        while 2 * node < len(chars):
            node *= 2
            if position >= offset + chars[node]:
                offset += chars[node]
                node += 1
        return node, offset


def _encode_leaves(encoder: PieceEncoder, texts: list[str]) -> list[np.ndarray]:
    """Encode each text and return the character and token counts of its leaves."""
    array = pa.array(texts, pa.string())
    encoded = encoder.encode(array)
    counts = -(-np.diff(encoded.text_pieces) // PIECES_PER_LEAF)
    starts = np.repeat(
        encoded.text_pieces[:-1], counts
    ) + PIECES_PER_LEAF * concat_ranges(np.zeros_like(counts), counts)
    offsets = np.append(starts, encoded.text_pieces[-1])
    char_counts = pc.utf8_length(
        from_utf8_buffers(to_utf8_buffers(array)[0], encoded.piece_bytes[offsets])
    ).to_numpy()
    leaves = np.column_stack([char_counts, np.diff(encoded.piece_ids[offsets])])
    return [
        leaves[start:end] for start, end in pairwise(sizes_to_offsets(counts).tolist())
    ]


def _count(batch: pa.RecordBatch, tokenizer: Broadcast) -> pa.RecordBatch:
    encoder = get_worker_encoder(tokenizer.value)
    texts = batch["text"].to_pylist()
    trees = [
        data and SegmentTree.from_bytes(data) for data in batch["tree"].to_pylist()
    ]
    rows_to_rebuild = [
        row
        for row, tree in enumerate(trees)
        if not tree or tree.chars[1] != len(texts[row])
    ]
    for row, leaves in zip(
        rows_to_rebuild,
        _encode_leaves(encoder, [texts[row] for row in rows_to_rebuild]),
    ):
        trees[row] = SegmentTree.over(leaves)
    n_tokens_before = [tree.tokens[1] for tree in trees]
    n_chars_reencoded = [0] * len(texts)

    edits = [
        [edit for edit in row or () if edit and edit["start"] is not None]
        for row in batch["edits"].to_pylist()
    ]
    pending_rows = range(len(texts))
    # Encode the first edit of every document in one batch, then the second, and so on.
    for edit_index in count():
        if not (
            pending_rows := [
                row for row in pending_rows if edit_index < len(edits[row])
            ]
        ):
            break
        affected_nodes, regions = [], []
        for row in pending_rows:
            texts[row], nodes, region = _apply_edit(
                texts[row], trees[row], edits[row][edit_index]
            )
            affected_nodes.append(nodes)
            regions.append(region)
            n_chars_reencoded[row] += len(region)
        for row, nodes, leaves in zip(
            pending_rows, affected_nodes, _encode_leaves(encoder, regions)
        ):
            trees[row] = trees[row].replace(nodes, leaves)

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": texts,
            "tree": [tree.to_bytes() for tree in trees],
            "n_tokens": [tree.tokens[1] for tree in trees],
            "n_tokens_before": n_tokens_before,
            "n_chars_reencoded": n_chars_reencoded,
        }
    )


def _apply_edit(text: str, tree: SegmentTree, edit: dict) -> tuple[str, range, str]:
    """Return the edited text, the leaves to update, and the region to re-encode for them."""
    start = min(max(edit["start"], 0), len(text))
    end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
    nodes, region_start, region_end = tree.around(start, end)
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[end:region_end]
    )
    return text[:region_start] + region + text[region_end:], nodes, region
