"""Read and write token files, which store a corpus's token ids in ``doc_id`` order as range-coded blocks.

Each file covers a range of document ids and stores one block per Parquet row, along with an index of
the block's documents. Parquet is only the container format: it provides Spark's commit protocol, so a
lost executor leaves no partial file, and works with any storage that Spark can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from starmart.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    from_utf8_buffers,
    to_list_array,
    map_batches,
    slice_text_batches,
)
from starmart.llm.frames import text_or_empty
from starmart.llm.range_coder import CorruptBlockError, decode_block, encode_block
from starmart.llm.tokenizing import broadcast_tokenizer, get_worker_encoder

IDS_PER_BLOCK = 3_000_000

# ``offset`` is the number of token ids in the preceding blocks of the same partition (``part``).
BLOCK_SCHEMA = """part long, offset long, n_ids long, doc_ids array<long>, lengths array<long>,
    index_crc32 long, block binary"""
# Blocks are large and already compressed. Small row groups limit how many a writer or reader holds in memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to the new directory ``path``.

    A block holds whole documents and is flushed soon after reaching ``block_ids`` tokens, so a long text
    produces a larger block. A null or empty text is written as just ``end_id``. Null document ids sort
    first, and rows with duplicate ids are all written, ordered by text hash. Other columns are ignored,
    and empty input produces a directory with no blocks.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encode = partial(
        _encode_partition, tokenizer=tokenizer, end_id=end_id, block_ids=block_ids
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = map_batches(sorted_texts, encode, BLOCK_SCHEMA, uses_cache=True)
    blocks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    tokenizer.destroy()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # This collects only one row per file.
    part_sizes = sorted(blocks.groupBy("part").sum("n_ids").collect())
    part_starts = dict(
        zip(
            (part for part, _ in part_sizes),
            accumulate((size for _, size in part_sizes), initial=0),
        )
    )
    decode = partial(_decode_blocks, part_starts=part_starts)
    return map_batches(
        blocks, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer, offset, n_tokens = [], 0, 0
    for batch in slice_text_batches(batches, size=min(block_ids, SLICE_BYTES)):
        encoded = get_worker_encoder(tokenizer.value).encode(batch["text"])
        ids = np.insert(encoded.ids, encoded.text_ids[1:], end_id)
        buffer.append((batch["doc_id"].to_pylist(), np.diff(encoded.text_ids) + 1, ids))
        n_tokens += len(ids)
        if n_tokens >= block_ids:
            yield _build_block(buffer, offset)
            buffer = []
            offset = offset + n_tokens
            n_tokens = 0
    if buffer:
        yield _build_block(buffer, offset)


def _build_block(
    slices: list[tuple[list, np.ndarray, np.ndarray]], offset: int
) -> pa.RecordBatch:
    doc_ids = pa.array(
        [doc_id for doc_ids, _, _ in slices for doc_id in doc_ids], pa.int64()
    )
    lengths = np.concatenate([lengths for _, lengths, _ in slices])
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_ids": [lengths.sum()],
            "doc_ids": to_list_array(list_offsets, doc_ids),
            "lengths": to_list_array(list_offsets, lengths),
            "index_crc32": [_index_checksum(offset, doc_ids, lengths)],
            "block": [encode_block(np.concatenate([ids for _, _, ids in slices]))],
        }
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], part_starts: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            doc_ids = row["doc_ids"].values
            lengths = row["lengths"].values.to_numpy()
            offset = row["offset"].as_py()
            if _index_checksum(offset, doc_ids, lengths) != row["index_crc32"].as_py():
                raise CorruptBlockError(
                    "The index of a token block does not match its checksum."
                )
            doc_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": part_starts[row["part"].as_py()]
                    + offset
                    + doc_offsets[:-1],
                    "n_tokens": lengths,
                    "ids": from_utf8_buffers(
                        decode_block(row["block"].as_py()), 4 * doc_offsets, pa.binary()
                    ),
                }
            )


def _index_checksum(offset: int, doc_ids: pa.Array, lengths: np.ndarray) -> int:
    return zlib.crc32(
        np.concatenate([[offset], doc_ids.fill_null(0).to_numpy(), lengths]).astype(
            "<i8"
        )
    )
