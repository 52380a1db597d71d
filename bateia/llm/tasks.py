"""Utilities for processing blocks of texts with NumPy and Python inside Spark tasks."""

import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bateia.llm.frames import text_or_empty

# Array operations on a block of this size fit in the CPU cache and stay well below the worker's memory limit.
BLOCK_SIZE = 250_000
SPACE = ord(" ")
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package = Path(__file__).resolve().parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "library", f"{package.name}-tasks.zip"
    )
    with _SHIP_LOCK:
        if archive.exists():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package.rglob("*.py"):
                zip_file.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(archive.as_uri())


def iter_blocks[T](
    items: Iterable[T], size: int = BLOCK_SIZE, length: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into blocks, yielding each once its total length reaches `size`. Items are not split."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += length(item) + 1
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized slices of up to about `size` bytes of `column`. Rows are not split."""
    for batch in filter(len, batches):
        offsets = boundary_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        starts = run_starts(offsets[:-1] * (offsets[-1] // size + 1) // offsets[-1])
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def map_texts(
    spark: SparkSession,
    function: Callable[[list], Sequence],
    return_type: str,
    *,
    column: str = "text",
    raw: bool = False,
) -> Column:
    """Apply `function` to blocks of texts as an Arrow UDF. It must return one `return_type` value per text.

    Texts are passed as `str`, or as UTF-8 `bytes` if `raw` is set. Nulls are passed as empty texts.
    """
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        texts = (
            value.as_py() if raw else value.as_py().decode(errors="replace")
            for value in values
        )
        results = [
            pa.array(function(block), arrow_type) for block in iter_blocks(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        text_or_empty(column).cast("binary")
    )


def lengths(items: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - start_offsets(sizes)[segment_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in any column, including the first row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array that shares the same memory."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data]
    ).cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. Inverse of `as_binary`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def boundary_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given sizes, followed by the final end offset."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def folded(text: str) -> np.ndarray:
    """Return the code points of `text`, lowercased and with non-alphanumeric characters replaced by spaces."""
    return _case_folding_table().take(code_points(text))


def compress(data: bytes) -> bytes:
    """Compress with zstd, which more than halves text. Spark's shuffle codec lacks entropy coding and saves little."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress(packed: bytes) -> bytes:
    return pa.decompress(
        packed[4:], int.from_bytes(packed[:4], "little"), "zstd", asbytes=True
    )


@cache
def _case_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else SPACE for c in characters), np.uint32
    )
