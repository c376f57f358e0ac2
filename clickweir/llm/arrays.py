"""Helpers for processing Arrow batches and NumPy arrays on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

TEXT_SLICE_BYTES = 1 << 19
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few text slices unless already configured, as a task holds several copies of a batch."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 * TEXT_SLICE_BYTES))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the ``offsets`` from ``sizes_to_offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of ``step`` elements covering ``length``. ``step`` is clamped to at least 1."""
    step = max(step, 1)
    return (slice(start, start + step) for start in range(0, length, step))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about half a megabyte of whole texts, to bound memory usage."""
    # Python workers are reused, and Arrow would otherwise retain the memory allocated for earlier batches.
    pa.default_memory_pool().release_unused()
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 64)
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // TEXT_SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets. Nulls count as empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty).dictionary_encode(),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct value."""
    distinct = strings.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        strings.indices.to_numpy()
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with a bijective mix that uses the SplitMix64 finaliser constants."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to ``width``."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), max(width, sizes.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
