"""Helpers for running NumPy code on size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.frames import limit_buffer_sizes
from starmart.runtime import resolve_output_dir
from starmart.sources.files import Folder

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

SLICE_BYTES = 2 << 20
# Cache that persists across tasks in the same Python worker.
WORKER_CACHE: dict[str, object] = {}
_ARCHIVE_NAME = "starmart-code.zip"
_ADD_PY_FILE_LOCK = Lock()


def map_batches(
    df: DataFrame, function: BatchMapper, schema: str, uses_cache: bool = False
) -> DataFrame:
    """Run ``mapInArrow``, shipping this library so that executors do not need it installed.

    Unless ``uses_cache`` is set, workers first clear ``WORKER_CACHE`` to free memory held by earlier jobs.
    """
    limit_buffer_sizes(df.sparkSession)
    with _ADD_PY_FILE_LOCK:
        _distribute_library(df.sparkSession)
    return df.mapInArrow(
        function if uses_cache else partial(_clear_cache_and_map, function), schema
    )


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_col: str = "text",
    uses_cache: bool = False,
) -> DataFrame:
    """Split each partition with ``slice_text_batches`` and apply ``function`` to every slice."""
    return map_batches(
        df,
        lambda batches: map(function, slice_text_batches(batches, text_col)),
        schema,
        uses_cache,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of text plus one row. Text must be non-null."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[text_col]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in pairwise(find_run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Rebuild an Arrow array from the output of ``to_utf8_buffers`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _clear_cache_and_map(
    function: BatchMapper, batches: Iterator[pa.RecordBatch]
) -> Iterable[pa.RecordBatch]:
    WORKER_CACHE.clear()
    return function(batches)


def _distribute_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, resolve_output_dir(spark))
    folder.create(_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
